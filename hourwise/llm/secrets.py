"""Secrets in texts: known forms by pattern, unknown ones by how their characters follow each other.

Two Markov models give the likelihood of a string's characters, each from the one before: one learns from strings that
patterns have shown to be secrets, one from all other long identifiers. A long string whose likelihood is far greater under the first model
is a secret as well. All work is done by built-in functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourwise.plans.warehouse import materialize

#: Pattern, group that must be long enough and its least length, by kind.
FORMS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: The kind of secrets that only the models find.
RANDOM = "random"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
IDENTIFIER = r"[A-Za-z0-9+/_=-]{16,}"

#: A string must be exp(LEAST_RATIO) times as likely among secrets as among identifiers.
LEAST_RATIO = 12.0
#: How many observations the overall frequency of characters counts for.
BACKGROUND = 200

_SPANS = "array<struct<start:int,end:int,text:string>>"


def _located(matches: str, gaps: str) -> Column:
    """Start, end and text of each match, from the matches and the texts between them."""
    pairs = F.arrays_zip(F.col(matches).alias("match"), F.slice(gaps, 1, F.size(matches)).alias("gap"))

    def add(so_far: Column, pair: Column) -> Column:
        start = so_far["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        return F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("text")))).alias("spans"))

    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans")), add)["spans"]


def _long(kind: str) -> Column:
    """The spans of a form that are long enough."""
    pattern, group, least = FORMS[kind]
    return F.filter(f"_{kind}", lambda x: F.length(F.regexp_extract(x["text"], pattern, group)) >= least)


def _named(kind: str, order: int) -> Column:
    """The spans of a kind as `find_secrets` gives them."""
    return F.transform(f"_{kind}", lambda x: F.struct(x["start"].alias("start"), F.lit(order).alias("order"), x["end"].alias("end"), F.lit(kind).alias("kind")))


def _matches(texts: DataFrame) -> DataFrame:
    """`texts` with an array column of spans for each form and for identifiers that none of them touches."""
    patterns = {kind: form[0] for kind, form in FORMS.items()} | {RANDOM: IDENTIFIER}
    found = texts.withColumns({f"_{kind}": F.regexp_extract_all("_text", F.lit(pattern), F.lit(0)) for kind, pattern in patterns.items()})
    gaps = {f"_{kind}_gaps": F.when(F.size(f"_{kind}") > 0, F.split("_text", pattern, -1)).otherwise(F.array().cast("array<string>")) for kind, pattern in patterns.items()}
    found = found.withColumns(gaps).withColumns({f"_{kind}": _located(f"_{kind}", f"_{kind}_gaps") for kind in patterns}).drop(*gaps)
    found = found.withColumns({f"_{kind}": _long(kind) for kind in FORMS})
    known = F.concat(*(F.col(f"_{kind}") for kind in FORMS))
    apart = lambda x: ~F.exists(known, lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"]))
    return found.withColumn(f"_{RANDOM}", F.filter(f"_{RANDOM}", lambda x: x["text"].rlike("[A-Za-z]") & apart(x)))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of each pair of neighbouring characters, from strings (text, secret).

    Only the counts of pairs leave the cluster. A character after which little was seen is followed by others
    as often as they occur at all. Without samples of one kind all ratios are 0.
    """
    size = len(ALPHABET) + 1
    place = lambda at: F.instr(F.lit(ALPHABET), F.substring("text", at, F.lit(1)))
    at = samples.where("length(text) > 1").select("secret", "text", F.explode(F.sequence(F.lit(1), F.length("text") - 1)).alias("at"))
    pairs = at.groupBy("secret", place(F.col("at")).alias("a"), place(F.col("at") + 1).alias("b")).count().collect()
    if len({x.secret for x in pairs}) < 2:
        return [0.0] * (size * size)
    likely = {}
    for secret in (True, False):
        counts = {(x.a, x.b): x["count"] for x in pairs if x.secret == secret}
        first, second = ([sum(n for pair, n in counts.items() if pair[side] == i) for i in range(size)] for side in (0, 1))
        share = [(n + 0.5) / (sum(second) + 0.5 * size) for n in second]
        likely[secret] = [math.log((counts.get((a, b), 0) + BACKGROUND * share[b]) / (first[a] + BACKGROUND)) for a in range(size) for b in range(size)]
    return [x - y for x, y in zip(likely[True], likely[False], strict=True)]


def _ratio(text: Column, model: list[float]) -> Column:
    """The log-likelihood ratio of a string."""
    ratios = F.split(F.lit(",".join(f"{x:.4f}" for x in model)), ",").cast("array<double>")
    place = lambda at: F.instr(F.lit(ALPHABET), F.substring(text, at, F.lit(1)))
    add = lambda total, at: total + F.element_at(ratios, place(at) * (len(ALPHABET) + 1) + place(at + 1) + 1)
    return F.aggregate(F.sequence(F.lit(1), F.length(text) - 1), F.lit(0.0), add)


def _joined(found: DataFrame, model: list[float]) -> DataFrame:
    found = found.withColumn(f"_{RANDOM}", F.filter(f"_{RANDOM}", lambda x: _ratio(x["text"], model) >= LEAST_RATIO))
    kinds = [*FORMS, RANDOM]
    return found.withColumn("secrets", F.array_sort(F.concat(*(_named(kind, i) for i, kind in enumerate(kinds))))).drop(*(f"_{kind}" for kind in kinds))


def _samples(found: DataFrame) -> DataFrame:
    known = found.select(F.explode(F.concat(*(F.col(f"_{kind}") for kind in FORMS))).alias("x"))
    known = known.select(F.regexp_extract("x.text", r"([A-Za-z0-9+/_=-]+)$", 1).alias("text"), F.lit(True).alias("secret"))
    return known.union(found.select(F.explode(f"_{RANDOM}").alias("x")).select("x.text", F.lit(False)))


def find_secrets(docs: DataFrame) -> DataFrame:
    """The columns of `docs` but text, and secrets: spans (start, order, end, kind) by start, then kind.

    Places count code points, ends are exclusive. FORMS says what each kind looks like; spans of the
    kind RANDOM are long strings that look like the corpus's known secrets rather than like its identifiers,
    and touch no other span. Null and empty texts have none. A column secrets in `docs` is replaced.
    """
    others = F.struct(*(F.col(f"`{x}`") for x in docs.columns if x not in ("text", "secrets")))
    texts = docs.select(others.alias("_row"), F.coalesce("text", F.lit("")).alias("_text"))
    found = materialize(_matches(texts).drop("_text"))
    return _joined(found, train(_samples(found))).select("_row.*", "secrets")


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """`docs` with `mask` in place of each secret that `find_secrets` finds; spans that touch share one.

    Null texts stay null, and all other columns as they are.
    """
    texts = docs.select(F.struct("*").alias("_row"), F.coalesce("text", F.lit("")).alias("_text"))
    model = train(_samples(materialize(_matches(texts.select("_text")).drop("_text"))))
    found = _joined(_matches(texts), model)

    def add(so_far: Column, span: Column) -> Column:
        fresh = span["start"] >= so_far["at"]
        between = F.substring("_text", so_far["at"] + 1, span["start"] - so_far["at"])
        text = F.when(fresh, F.concat(so_far["text"], between, F.lit(mask))).otherwise(so_far["text"])
        return F.struct(F.greatest(so_far["at"], span["end"]).alias("at"), text.alias("text"))

    masked = F.aggregate("secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), add, lambda x: F.concat(x["text"], F.substring("_text", x["at"] + 1, F.length("_text"))))
    text = F.when(F.size("secrets") > 0, masked).otherwise(F.col("_row.text"))
    return found.select(*(text.alias("text") if x == "text" else F.col(f"_row.`{x}`") for x in docs.columns))
