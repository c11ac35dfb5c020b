"""Personal data in texts, found by weak supervision and built-in Spark functions only.

Patterns propose spans. E-mail addresses, IP addresses, card numbers and phone
numbers that pass their checks always count. For identifiers without a fixed
form (access tokens, account and document numbers), three kinds of labelers vote:
patterns on the value, a gazetteer of words that announce an identifier, and
the signs around the span. Expectation-maximisation estimates from the counted
vote patterns how reliable each labeler is, and the resulting probabilities train
a classifier on features of the span, which then decides. Most short values with
digits are plain numbers, so those are candidates only where a word announces
them or their form is known, and the majority of the votes decides. Only counts
of vote and feature patterns, whose number is fixed, ever reach the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reqsync.llm.labels import free_name
from reqsync.llm.storage import read_corpus, saved

# The patterns take each run of characters at its start only, and never give back what
# they took, so a long text costs one pass.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "identifier": r"(?<![A-Za-z0-9_-])[A-Za-z_-]*+[0-9][A-Za-z0-9_-]*+",
}
# A sign without which a pattern cannot match, to pass over most texts quickly.
NEEDED = {"email": "@", "ip": ".", "phone": "+"}
BASE_KINDS = ("email", "ip", "card", "phone")
OCTET = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
# From this length on, identifiers are candidates wherever they stand.
LONG_IDENTIFIER = 12
SOCIAL_SECURITY = "^[0-9]{3}-[0-9]{2}-[0-9]{4}$"
COUNT_OR_YEAR = "^(?:[0-9]{1,3}|(?:19|20)[0-9]{2})$"

# Words that announce an identifier of a person or an account.
GAZETTEER = ("account", "api", "iban", "id", "key", "license", "login", "member", "passport",
             "password", "patient", "pin", "secret", "ssn", "tax", "token", "user")
# Words that can stand between the announcing word and the value.
LINKING = "(?:number|no|nr|num|code|is|was)"
# Base spans that an identifier is compared with at once.
BLOCK = 128

VOTES = ("by_pattern", "by_gazetteer", "by_context")
FEATURES = ("length_class", "digit_class", "case_class", "announced", "assigned")
SPAN = "array<struct<start:bigint,stop:bigint,value:string,before:string,after:string>>"


def _luhn(digits: Column) -> Column:
    """Whether a string of at most 19 digits has a valid check digit."""
    def weighed(digit: Column, place: Column) -> Column:
        doubled = digit.cast("int") * (place % 2 + 1)
        return doubled - F.when(doubled > 9, 9).otherwise(0)

    signs = F.filter(F.split(F.reverse(digits), ""), lambda c: c != "")
    return F.aggregate(F.transform(signs, weighed), F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, span: Column) -> Column:
    value = span["value"]
    digits = F.regexp_replace(value, "[^0-9]", "")
    n = F.length(digits)
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"),
        "card": F.when(n.between(16, 19), _luhn(digits)).otherwise(False),
        "phone": n.between(8, 15),
        "identifier": ~_short(span) | value.rlike(SOCIAL_SECURITY) | _announcing(span).isin(*GAZETTEER),
    }[kind]


def _spans(text: Column, found: Column, kind: str) -> Column:
    """Spans of the matches ``found``, with the text around each, in code points."""
    parts = F.split(text, PATTERNS[kind], -1)
    none = F.array().cast(SPAN)
    # Where each part begins, summed up alone: plain numbers are cheap to carry along.
    begins = F.aggregate(
        F.arrays_zip(parts.alias("part"), found.alias("value")), F.array(F.lit(0).cast("long")),
        lambda ends, x: F.concat(ends, F.array(F.coalesce(
            F.element_at(ends, -1) + F.length(x["part"]) + F.coalesce(F.length(x["value"]), F.lit(0)),
            F.lit(0).cast("long")))))
    step = F.arrays_zip(parts.alias("part"), found.alias("value"), begins.alias("at"),
                        F.slice(parts, 2, F.greatest(F.size(parts), F.lit(1))).alias("next"))

    def span(x: Column) -> Column:
        start = x["at"] + F.length(x["part"])
        return F.struct(start.alias("start"), (start + F.length(x["value"])).alias("stop"),
                        x["value"].alias("value"), F.right(x["part"], F.lit(40)).alias("before"),
                        F.left(x["next"], F.lit(1)).alias("after"))

    spans = F.transform(F.filter(step, lambda x: x["value"].isNotNull()), span).cast(SPAN)
    return F.when(F.size(found) > 0, F.filter(spans, lambda s: _valid(kind, s))).otherwise(none)


def with_candidates(docs: DataFrame, column: str) -> DataFrame:
    """``docs`` with the struct ``column`` that holds an array of spans for each kind.

    Base spans have passed their checks; an identifier that touches one is left out.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # Columns of their own, which Spark computes once a text; it would work out
    # the fields of a struct anew for every span that is compared with them.
    names = {kind: free_name(docs, f"{kind}_spans") for kind in (*PATTERNS, "base", "blocks")}
    matched = docs.withColumns({
        names[kind]: F.when(F.contains(text, F.lit(NEEDED.get(kind, ""))),
                            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
        .otherwise(F.array().cast("array<string>")) for kind, pattern in PATTERNS.items()})
    spans = matched.withColumns({names[k]: _spans(text, F.col(names[k]), k) for k in PATTERNS})
    base, blocks = F.col(names["base"]), F.col(names["blocks"])
    identifiers = F.col(names["identifier"])
    spans = spans.withColumn(names["base"], F.array_sort(F.concat(*(F.col(names[k]) for k in BASE_KINDS))))
    # Base spans in blocks by place, so that an identifier is compared with few of them.
    block = F.transform(F.sequence(F.lit(1), F.size(base), F.lit(BLOCK)), lambda i: F.slice(base, i, BLOCK))
    spans = spans.withColumn(names["blocks"], F.when(F.size(base) > 0, F.transform(block, lambda b: F.struct(
        b[0]["start"].alias("start"), F.array_max(b["stop"]).alias("stop"), b.alias("spans")))))

    def apart(x: Column) -> Column:
        def touches(s: Column) -> Column:
            return (s["start"] < x["stop"]) & (x["start"] < s["stop"])

        return ~F.exists(blocks, lambda b: touches(b) & F.exists(b["spans"], touches))

    apart_only = F.when(blocks.isNotNull(), F.filter(identifiers, apart)).otherwise(identifiers)
    return spans.select(*(F.col(f"`{c}`") for c in docs.columns), F.struct(
        *(F.col(names[k]).alias(k) for k in BASE_KINDS), apart_only.alias("identifier")).alias(column))


def _short(span: Column) -> Column:
    return F.length(span["value"]) < LONG_IDENTIFIER


def _announcing(span: Column) -> Column:
    """The word before an identifier, in lower case and without linking words."""
    return F.lower(F.regexp_extract(
        span["before"], rf"(?i)([a-z]+)(?:[^a-z0-9]{{1,6}}{LINKING})*[^a-z0-9]{{0,6}}$", 1))


def _assigned(span: Column) -> Column:
    return span["before"].rlike(r"""[=:#]\s?["']?$""")


def votes(span: Column) -> dict[str, Column]:
    """Each labeler's vote on an identifier: 1 for, 0 against, -1 if it has no opinion."""
    value = span["value"]
    random_looking = value.rlike("^(?:[0-9a-f]{24,}|[0-9A-F]{24,})$") | (
        value.rlike("[0-9].*[A-Za-z].*[0-9]") & (F.length(value) >= 20))
    quoted = span["before"].rlike("""["']$""") & span["after"].isin('"', "'")
    inside_word = span["after"].rlike(r"^[./@%]$") | span["before"].rlike(r"[./@%]$")
    linked = span["before"].rlike(rf"(?i)[^a-z]{LINKING}[^a-z0-9]{{1,6}}$")
    return {
        "by_pattern": F.when(random_looking | value.rlike(SOCIAL_SECURITY), 1)
        .when(value.rlike(COUNT_OR_YEAR), 0).when(value.rlike("^[A-Za-z_-]+[0-9]{1,4}$"), 0)
        .otherwise(-1),
        "by_gazetteer": F.when(_announcing(span).isin(*GAZETTEER), 1).when(_short(span), -1)
        .otherwise(0),
        "by_context": F.when(quoted | _assigned(span) | (_short(span) & linked), 1)
        .when(inside_word & ~(_short(span) & (span["after"] == ".")), 0).otherwise(-1),
    }


def features(span: Column) -> dict[str, Column]:
    """What the classifier sees of an identifier, each a small whole number."""
    value = span["value"]
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    return {
        "length_class": F.least(F.floor(F.length(value) / 8), F.lit(6)).cast("int"),
        "digit_class": F.floor(4 * digits / F.length(value)).cast("int"),
        "case_class": F.when(value == F.lower(value), 0).when(value == F.upper(value), 1).otherwise(2),
        "announced": _announcing(span).isin(*GAZETTEER).cast("int"),
        "assigned": _assigned(span).cast("int"),
    }


def estimate_reliability(counts: dict[tuple[int, ...], int], rounds: int = 50
                         ) -> dict[tuple[int, ...], float]:
    """Probability that a span is personal data, for each pattern of votes.

    Labelers are taken as independent given the truth. Their rates and the share
    of true spans are estimated in turn with the probabilities, beginning with
    the share of votes in favour.
    """
    belief = {v: (1 + v.count(1)) / (2 + v.count(1) + v.count(0)) for v in counts}
    for _ in range(rounds):
        total = sum(counts.values())
        true = sum(n * belief[v] for v, n in counts.items())
        rate: dict[tuple[int, int, bool], float] = defaultdict(float)
        for v, n in counts.items():
            for labeler, vote in enumerate(v):
                rate[labeler, vote, True] += n * belief[v]
                rate[labeler, vote, False] += n * (1 - belief[v])
        for v in counts:
            odds = math.log((true + 1) / (total - true + 1))
            for labeler, vote in enumerate(v):
                odds += math.log((rate[labeler, vote, True] + 1) / (true + 3))
                odds -= math.log((rate[labeler, vote, False] + 1) / (total - true + 3))
            belief[v] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return belief


SpanModel = dict[tuple[str, int], float]


def fit_span_model(candidates: DataFrame, column: str) -> SpanModel:
    """Log odds per feature value of long identifiers, from the labelers' estimated verdicts.

    Without candidates the model is empty and accepts nothing.
    """
    spans = candidates.select(F.explode(F.col(f"`{column}`")["identifier"]).alias("span"))
    span = F.col("span")
    rows = (spans.where(~_short(span)).select(*(v.alias(k) for k, v in (votes(span) | features(span)).items()))
            .groupBy(*VOTES, *FEATURES).count().collect())
    counts: dict[tuple[int, ...], int] = defaultdict(int)
    for row in rows:
        counts[tuple(row[v] for v in VOTES)] += row["count"]
    belief = estimate_reliability(counts)
    weight: dict[tuple[str, int], list[float]] = defaultdict(lambda: [1.0, 1.0])
    total = [1.0, 1.0]
    for row in rows:
        p = belief[tuple(row[v] for v in VOTES)]
        for side, share in enumerate((1 - p, p)):
            total[side] += share * row["count"]
            for f in FEATURES:
                weight[f, row[f]][side] += share * row["count"]
    model = {key: math.log(yes / total[1]) - math.log(no / total[0])
             for key, (no, yes) in weight.items()}
    return model | {("prior", 0): math.log(total[1] / total[0])} if rows else {}


def _accepted(model: SpanModel, span: Column) -> Column:
    """Whether an identifier counts: by the classifier, or by the votes if it is short."""
    odds = F.lit(model.get(("prior", 0), -1.0))
    for name, value in features(span).items():
        known = F.lit(0.0)
        for (f, v), weight in model.items():
            if f == name:
                known = F.when(value == v, F.lit(weight)).otherwise(known)
        odds = odds + known
    lead = sum((F.when(vote == 1, 1).when(vote == 0, -1).otherwise(0)
                for vote in votes(span).values()), F.lit(0))
    return F.when(_short(span), lead > 0).otherwise(odds > 0)


def accepted_spans(model: SpanModel, column: str) -> Column:
    """All spans that count, as structs of kind, start and stop, by kind and place."""
    every = F.col(f"`{column}`")

    def named(kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(
            F.lit(kind).alias("kind"), s["start"].alias("start"), s["stop"].alias("stop")))

    return F.concat(*(named(k, every[k]) for k in BASE_KINDS), named(
        "identifier", F.filter(every["identifier"], lambda s: _accepted(model, s))))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts per kind, all spans and a digest of the base ones.

    A null text counts as empty and has no spans.
    """
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    found = saved(with_candidates(docs, "found").select("doc_id", "found"), "personal-data")
    model = fit_span_model(found, "found")
    spans = accepted_spans(model, "found")
    base = F.filter(spans, lambda s: s["kind"] != "identifier")
    return found.select(
        "doc_id", *(F.size(F.col("found")[k]).cast("long").alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(spans).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span replaced by its kind in square brackets.

    ``n_chars``, where the table has it, follows the new text. Texts without
    spans, nulls included, stay as they are.
    """
    name = free_name(docs, "found")
    found = saved(with_candidates(docs, name), "personal-data")
    model = fit_span_model(found.select(f"`{name}`"), name)
    spans = F.array_sort(F.transform(accepted_spans(model, name), lambda s: F.struct(
        s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"))))
    text = F.col("text")
    begin = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def mask(state: Column, s: Column) -> Column:
        clear = F.substring(text, (state["at"] + 1).cast("int"),
                            (s["start"] - state["at"]).cast("int"))
        new = F.struct(s["stop"].alias("at"), F.concat(
            state["out"], clear, F.lit("["), F.upper(s["kind"]), F.lit("]")).alias("out"))
        longer = F.struct(F.greatest(s["stop"], state["at"]).alias("at"), state["out"].alias("out"))
        return F.when(s["start"] >= state["at"], new).otherwise(longer)

    rest = F.length(text).cast("int")
    masked = F.aggregate(spans, begin, mask, lambda s: F.concat(
        s["out"], F.substring(text, (s["at"] + 1).cast("int"), rest)))
    changed = {"text": F.when(F.size(spans) > 0, masked).otherwise(text)}
    out = found.withColumns(changed).select(*(F.col(f"`{c}`") for c in docs.columns))
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out
