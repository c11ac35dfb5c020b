"""Ids from shared pieces against the tokenizers library."""

import os
import random

from tokenizers import Tokenizer

from reqsync.llm.word_pieces import KEPT_BYTES, PieceTable


def test_equals_the_library_on_odd_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(4)
    parts = ["Word", "word.", "WORD's", "it'll", "'S", "don''t", "x1y22", "Straße", "ÉTÉ", "ét", "ΣΑΣ", "İx",
             "\n", "a\tb", "<|endoftext|>", "<|ENDOFTEXT|>", "a<|endoftext|>b", " ", "ﬁ", "日本語", "--!?", "_",
             "²", "ª", "", "\x00", " ", "Dž", "🙂"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(600)] + ["", " ", "a" * 3000]
    with open(path, encoding="utf-8") as file:
        table = PieceTable(file.read())
    for limit in (KEPT_BYTES, 1):  # at 1 the tables forget everything after each group
        table.limit = table.pieces.limit = limit
        for group in (texts[:300], texts[300:]):
            ids, sizes = table.ids_of([t.split(" ") for t in group])
            ids = ids.tolist()
            for text, size in zip(group, sizes):
                assert ids[:size] == library.encode(text, add_special_tokens=False).ids, text
                ids = ids[size:]
            assert not ids
