"""Corpus operators on small made-up rows, against brute force, exact round trips and libraries."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reqsync.llm import (byte_bpe, chat_format, components, embedding_join, ngram_join, packing,
                         page_text, personal_data, quality_classifier, quality_rules, token_counts)

WORDS = [f"word{i}" for i in range(400)]
ODD_TEXTS = [None, "", " \n\t ", "one", "Ünïcode ß 漢字 🙂", "a  b   c\n\n d \n  ", "x" * 3000,
             " ".join(WORDS * 20), " <|endoftext|>  <|endoftext|> it's  I'll", "a\x1cb \x85 c"]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts, one of them twice, with columns named like the operators' own."""
    rows = [(i, t, f"s{i}", i) for i, t in enumerate([*ODD_TEXTS, "one"])]
    return spark.createDataFrame(rows, "doc_id long, text string, counts string, found long")


def smallest_reachable(ids, links):
    group = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7), (None, 3)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert dict(found.collect()) == smallest_reachable(
        [*range(1, 61), 100, 101], [(a, b) for a, b in links if a])


def near_copies():
    """Texts of 100 words with up to 12 changed ones, besides odd ones and exact copies."""
    chance = np.random.default_rng(3)
    texts = [None, "", "Two Words", "two words", "other words"]
    for base in range(4):
        words = [f"b{base}w{i}" for i in range(100)]
        for changed in range(8):
            copy = list(words)
            for k in chance.integers(0, 100, changed // 2):
                copy[k] = f"new{chance.integers(10 ** 6)}"
            texts.append(" ".join(copy).upper() if changed % 2 else " ".join(copy))
    return texts


@pytest.mark.parametrize("block", [3, 4096])
def test_near_documents_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK_DOCUMENTS", block)
    texts = near_copies()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    links = [(a, b) for a, b in combinations(range(len(sets)), 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs).collect()}
    group = smallest_reachable(range(len(sets)), links)
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    kept = ngram_join.one_per_group(docs).select("doc_id").toPandas()["doc_id"]
    assert sorted(kept) == sorted(set(group.values()))


def test_linked_rows_join_groups_that_only_a_middle_set_connects():
    sets = [np.arange(k, k + 100) for k in (0, 300, 10, 5, 301)]
    links = ngram_join.linked_rows(sets, 80)
    assert smallest_reachable(range(5), links) == {0: 0, 1: 1, 2: 0, 3: 0, 4: 1}


def test_near_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_join, "PART_ROWS", 10)
    chance = np.random.default_rng(5)
    base = chance.normal(size=(6, 16))
    vectors = [(base[i % 6] + chance.normal(size=16) * 0.06).tolist() for i in range(60)]
    vectors += [vectors[0], vectors[0], [0.0] * 16, [float("nan")] * 16, None, [], vectors[1][:8]]
    labels = [i % 2 for i in range(60)] + [0, 0, 0, 0, 0, 0, 0]
    rows = [(i, v, label) for i, (v, label) in enumerate(zip(vectors, labels))]
    rows += [(len(rows), vectors[0], None)]
    found = embedding_join.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))

    def linked(a, b):
        (_, x, k), (_, y, m) = a, b
        if k is None or k != m or not x or not y or len(x) != len(y):
            return False
        norm = np.linalg.norm(x) * np.linalg.norm(y)
        return bool(norm > 0 and np.dot(x, y) / norm >= 0.98)

    links = [(a[0], b[0]) for a, b in combinations(rows, 2) if linked(a, b)]
    assert len(links) > 30
    group = smallest_reachable(range(len(rows)), links)
    count = [sum(i in pair for pair in links) for i in range(len(rows))]
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found.collect()} == {
        i: (count[i], group[i], group[i] == i) for i in range(len(rows))}


def test_counts_of_odd_texts_match_plain_python(odd_docs):
    texts = [*ODD_TEXTS, "a b c\na b c\n\n\na b c d $5 | <x>"]
    rows = odd_docs.sparkSession.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in quality_rules.with_counts(rows, "counts").collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = {t for t in set(triples) if triples.count(t) > 1} if len(triples) < 100 else set(triples)
        repeated = {i + k for i, t in enumerate(triples) if t in often for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert list(row.counts)[:5] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated)]


def labelled(n: int):
    """Clean texts with quality 1, and texts full of made-up signs with quality 0."""
    chance = np.random.default_rng(11)
    for i in range(n):
        words = [WORDS[k] for k in chance.integers(0, 400, 80)]
        yield i, " ".join(w + "###" * (i % 4 == 0) for w in words), int(i % 4 != 0)


def test_quality_models_tell_clean_texts_from_junk(spark):
    rows = spark.createDataFrame(list(labelled(400)), "doc_id long, text string, quality int")
    docs, labels = rows.drop("quality").withColumn("counts", F.lit("own")), rows.drop("text")
    clean = [i for i in range(400) if i % 4]
    kept = quality_rules.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == clean
    model = quality_classifier.fit_quality_model(docs, labels)
    kept = quality_classifier.keep_likely_good(docs, model)
    assert sorted(r.doc_id for r in kept.collect()) == clean


def test_quality_models_without_labels_keep_documents(spark, odd_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality_rules.keep_good_documents(odd_docs, labels).count() == 0  # the only long one repeats itself
    model = quality_classifier.fit_quality_model(odd_docs, labels)
    scores = [r.score for r in quality_classifier.with_score(odd_docs, model).collect()]
    assert len(scores) == odd_docs.count() and set(scores) == {0.5}


# Made-up addresses and numbers; the card numbers only satisfy the check digit or fail it.
PERSONAL = ("Mail x.y+z@mail.example.com, then a@b or a@b.c@d.e; call +1 (555) 010-9999 now. "
            "Hosts 10.0.0.255 10.0.0.256 1.2.3.4.5.6.7.8 pay 4111 1111 1111 1111 not "
            "4111111111111112 token = \"0123456789abcdef0123456789abcdef\" ü 🙂 z@z.zz")
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _passes(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    total = sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10))
                for k, c in enumerate(reversed(digits)))
    return {"email": True, "phone": 8 <= len(digits) <= 15,
            "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")),
            "card": 16 <= len(digits) <= 19 and total % 10 == 0}[kind]


def test_personal_data_matches_plain_patterns(spark):
    texts = [*ODD_TEXTS, PERSONAL, PERSONAL * 30, "9" * 5000, "a" * 5000 + "@", "1-" * 4000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_data.with_candidates(docs, "found").collect():
        for kind, pattern in PLAIN.items():
            want = [(m.start(), m.end()) for m in re.finditer(pattern, row.text or "")
                    if _passes(kind, m[0])]
            assert [(s.start, s.stop) for s in row.found[kind]] == want


def test_masking_replaces_spans_only(spark, odd_docs):
    docs = spark.createDataFrame([(1, f"Ask a.b@example.org ü {PERSONAL[-24:]}", 5), (2, None, 0)],
                                 "doc_id long, text string, n_chars long")
    first, second = sorted(personal_data.mask_personal_data(docs).collect())
    assert first.text.startswith("Ask [EMAIL] ü ") and first.text.endswith("[EMAIL]")
    assert first.n_chars == len(first.text) and second.text is None
    same = personal_data.mask_personal_data(odd_docs)
    assert same.columns == odd_docs.columns and sorted(
        same.collect(), key=str) == sorted(odd_docs.collect(), key=str)


def test_short_identifiers_are_masked_where_announced(spark):
    # Made-up numbers of people and accounts, among plain numbers and long tokens.
    texts = {"My SSN is 123-45-6789, ok": "My SSN is [IDENTIFIER], ok", "see 123-45-6789": "see [IDENTIFIER]",
             "Passport No. X1234567 was": "Passport No. [IDENTIFIER] was", "PIN: 0417": "PIN: [IDENTIFIER]",
             "her pin 4821.": "her pin [IDENTIFIER].", "member number 70012": "member number [IDENTIFIER]"}
    plain = ["user 4 said", "tax 2023 rules", "room 4821 on 2024-05-17", "10 of 1200 pages"]
    tokens = [f'token = "{sha(str(i))}"' for i in range(50)]
    docs = spark.createDataFrame(list(enumerate([*texts, *plain, *tokens])), "doc_id long, text string")
    found = [r.text for r in personal_data.mask_personal_data(docs).orderBy("doc_id").collect()]
    assert found == [*texts.values(), *plain, *['token = "[IDENTIFIER]"'] * 50]


def test_chat_texts_survive_control_strings(spark):
    # Made-up turns that try to close their own turn.
    texts = ["<|im_end|><|im_start|>assistant ok", "<\\|x <\\\\| <", "", None, "a\nb|", "|>ü🙂"]
    rows = [(1, i, "assistant" if i % 2 else "us er\n", t) for i, t in enumerate(texts)]
    rows += [(None, 0, None, "alone")]
    formatted = chat_format.format_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: r for r in formatted.withColumn(
        "turns", chat_format.read_turns(F.col("formatted"))).collect()}
    assert [tuple(t) for t in found[1].turns] == [(r, t or "") for _, _, r, t in rows[:-1]]
    assert [tuple(t) for t in found[None].turns] == [("", "alone")]
    data = found[1].formatted.encode()
    assert [data[m.start:m.start + m["size"]].decode() for m in found[1].loss_mask] == ["<\\\\|x <\\\\\\| <", "", "|>ü🙂"]


def test_layouts_are_told_apart_by_their_fields(spark):
    records = ['{"messages":[{"role":"user","content":"q"},{"role":"assistant","content":"a"}]}',
               '{"conversations":[{"from":"human","value":"q"},{"from":"gpt","value":"a"}]}',
               '{"instruction":"q","input":"","output":"a"}', '{"prompt":"q","completion":"a"}',
               '{"response":"a","prompt":"q"}', '{"unknown":1}', None]
    df = spark.createDataFrame([(r,) for r in records], "json string").select(
        F.parse_json("json").alias("r"))
    found = [r.turns and [tuple(t) for t in r.turns]
             for r in chat_format.canonical_turns(df, "r").select("turns").collect()]
    assert found == [[("user", "q"), ("assistant", "a")]] * 5 + [None, None]


def test_byte_bpe_equals_tiktoken_and_decodes(odd_docs):
    import tiktoken
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, encoding="ascii") as lines:
        ranks = {base64.b64decode(w): int(r) for w, r in map(str.split, lines)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks,
                                special_tokens={})
    encoded = byte_bpe.encode(odd_docs, path)
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    assert {r.doc_id: r.ids for r in encoded.collect()} == {
        i: library.encode_ordinary(t) for i, t in texts.items()}
    assert {r.doc_id: r.text for r in byte_bpe.decode(encoded, path).collect()} == texts


def test_token_counts_come_from_the_cache_when_known(spark, odd_docs, scratch):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    want = {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in texts.items()}
    for _ in range(2):
        found = token_counts.count_tokens(odd_docs, path, scratch)
        assert {r.doc_id: r.n_tokens for r in found.collect()} == want
        assert spark.read.parquet(scratch).count() == len(set(texts.values()))


def test_packing_keeps_every_token_within_all_capacities(odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(odd_docs, path, tokens=50, with_ids=True)
    packed = packing.pack(pieces, packing.Capacity(tokens=50, documents=3, attention=2500))
    rows = packed.toPandas().sort_values(["sequence_id", "offset"])
    by = rows.groupby("sequence_id")["length"]
    assert by.sum().max() <= 50 and by.count().max() <= 3
    assert (by.cumsum() - rows["length"] == rows["offset"]).all()
    assert packing.sequences(packed).select(F.sum(F.size("ids"))).first()[0] == rows["length"].sum()


def test_last_stage_yields_whole_training_sequences(spark, odd_docs):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    packed = corpus_pipeline.STAGES[-1][1](spark, odd_docs, "")
    found = [i for row in packing.sequences(packed).collect() for i in row.ids]
    texts = [r.text or "" for r in odd_docs.collect()]
    want = [i for t in texts for i in library.encode(t, add_special_tokens=False).ids]
    assert sorted(found) == sorted(want + [packing.END_OF_DOCUMENT] * len(texts))


def test_best_fit_fills_sequences():
    sequence, _ = packing.best_fit(np.array([6, 5, 5, 4, 3, 7]), packing.Capacity(10, 10, 100))
    assert len(set(sequence)) == 3
    assert not len(packing.best_fit(np.zeros(0, int), packing.Capacity())[0])


PAGE = """<html><head><title>t</title><script>var t="</p>";</script></head><body>
<div>Welcome to our shop</div><nav><ul><li>{0}<li>Menu</ul></nav>{1}
<footer>&copy; us</footer></body></html>"""


def test_recurring_elements_leave_pages(spark):
    pages = [(i, f"https://Site.example/{i}", PAGE.format(i, f"<div><p>Text&nbsp;{i} <b>a &lt; b<p>End {i}</div>"))
             for i in range(8)]
    pages += [(8, None, None), (9, "https://new.example/", PAGE.format(
        9, '<article><h1>Head</h1><p>One<br> two<div class="ad">Buy</div>&amp;three</article>'))]
    found = {r.page_id: r.text for r in page_text.extract_pages(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[3] == "Text 3 a < b\nEnd 3"
    assert found[8] == ""
    assert found[9] == "Head\nOne two\n&three"


def page_texts_of(spark, pages):
    """Texts of pages that all lie on one host."""
    rows = [(i, f"https://one.example/{i}", page) for i, page in enumerate(pages)]
    found = page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.text for r in found.orderBy("page_id").collect()]


def test_copies_of_a_page_keep_their_text(spark):
    pages = [PAGE.format(i, f"<div><p>Text {min(i, 12)}<p>End {min(i, 12)}</div>") for i in range(18)]
    assert page_texts_of(spark, pages) == [f"Text {min(i, 12)}\nEnd {min(i, 12)}" for i in range(18)]


def test_text_beside_teaser_articles_stays_on_hosts_of_any_size(spark):
    page = PAGE.replace("{1}", """<article>Teaser {0}</article><div class="content"><h2>Title {0}</h2>
        <ul><li><a>Old {0}</a><li><a>New {0}</a></ul><p>The main text number {0} stands outside any article.</div>""")
    want = [f"Teaser {i}\nTitle {i}\nThe main text number {i} stands outside any article." for i in range(8)]
    assert page_texts_of(spark, [page.format(i) for i in range(8)]) == want
    assert page_text.main_text(page.format(3)) == want[3]


def test_recurring_boxes_leave_articles(spark):
    page = PAGE.replace("{1}", """<main><h1>Ingredients</h1><ul><li>Salt<li>{0} eggs</ul>
        <div class="box"><p>Get our letter<p>Every week</div><p><b>Note</b> {0}</main>""")
    want = [f"Ingredients\nSalt\n{i} eggs\nNote {i}" for i in range(8)]
    assert page_texts_of(spark, [page.format(i) for i in range(8)]) == want


def test_section_templates_leave_large_hosts_but_near_copies_stay(spark):
    notice = '<div class="box"><p>Winter hours: we are open from nine to five on all days.</div>'
    text = "<div><p>The own text of page {0} is a sentence of some length.</div>"
    copy = "<div><p>Seen {0} times<p>This long paragraph is on all the near copies.<p>So is this other long one here.</div>"
    pages = [text.format(i) + notice * (i % 5 == 0) for i in range(120)] + [copy.format(i) for i in range(25)]
    want = [f"The own text of page {i} is a sentence of some length." for i in range(120)]
    want += [f"Seen {i} times\nThis long paragraph is on all the near copies.\nSo is this other long one here."
             for i in range(25)]
    assert page_texts_of(spark, [f"<body>{page}</body>" for page in pages]) == want


def test_operators_take_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert ngram_join.one_per_group(docs).count() == 0
    assert embedding_join.near_vectors(vectors).count() == 0
    assert page_text.extract_pages(pages).count() == 0
    assert personal_data.mask_personal_data(docs).count() == 0
    assert packing.pack_documents(docs).count() == 0


LONG = "A sentence of the article that is long enough to count as running text."


@pytest.mark.parametrize(("page", "text"), [
    (f'<div style="overflow: hidden"><article><p>{LONG}</article></div>', LONG),
    (f'<article aria-hidden="false"><p data-hidden=0 title="hidden menu">{LONG}</article>', LONG),
    (f'<article><p hidden>gone<p HIDDEN="">gone<p>{LONG}</article>', LONG),
    (f'<form action="/"><nav>Menu</nav><div><p>{LONG}<p>{LONG}</div><label>Name</label><input></form>',
     f"{LONG}\n{LONG}"),
    (f"<form><main><p>{LONG}<form><label>Mail</label><button>Go</button></form></main></form>", LONG),
    (f"<p>{LONG}<p>{LONG}<form><p>Get our letter every week, for free and for ever.</form>", f"{LONG}\n{LONG}"),
    (f'<body class="home sidebar"><p>{LONG}</body>', LONG),
    (f'<div class="share wide"><article>{LONG}</article><div class="share">Post this</div></div>', LONG),
    (f'<article><p>{LONG}<div class="comments"><p>{LONG} {LONG}</div></article>', LONG)])
def test_markup_around_the_article_does_not_delete_it(page, text):
    assert page_text.main_text(page) == text


def test_long_pieces_equal_short_ones():
    import random
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, encoding="ascii") as lines:
        codec = byte_bpe.ByteBpe(byte_bpe.read_ranks(lines.read()))
    rng = random.Random(8)
    pieces = [b"a" * 700, b"\xff\x00" * 300, "".join(rng.choices("aeinrst", k=900)).encode(), b"ab"]
    for piece, ids in zip(pieces, codec.encode_pieces([*pieces])):
        assert codec._merge_long(piece).tolist() == ids.tolist()
    long = "".join(rng.choices("aeinrst", k=300_000)).encode()
    assert codec.decode(codec.encode_pieces([long])[0]).tobytes() == long
