"""Personal data in texts, by weak supervision over candidate spans.

Four strict patterns with their checks (e-mail addresses, IP addresses, card
numbers, international phone numbers) always count. Looser candidates, written
out addresses and phone numbers without a country code, are judged: a pattern,
a gazetteer and a context labeler vote on every address and phone number,
strict ones included; expectation-maximisation estimates how reliable each labeler is; and
a span classifier trained on the outcome decides. Everything that touches text
is a Spark SQL expression; only counts of vote patterns reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marten.sources.tables import read_table

#: Strict kinds, in the order that sorts spans with one start. Runs are matched whole: giving characters back could never help.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Kinds the classifier judges.
LOOSE = {
    "written_email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[\[(\x20]at[\])\x20]\x20?[A-Za-z0-9-]++\x20?[\[(\x20]dot[\])\x20]\x20?[A-Za-z]{2,}+",
    "local_phone": r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])",
}
KINDS = [*STRICT, *LOOSE]
#: What a text must contain to be searched for a kind at all.
HINTS = {"email": "@", "ip": ".", "phone": "+", "written_email": "dot"}

#: The gazetteer: common endings of mail domains, and toll-free or reserved phone prefixes.
DOMAIN_ENDINGS = "com org net edu gov info io de fr es uk eu ch at it nl".split()
PHONE_PREFIXES = "800 833 844 855 866 877 888 555".split()
#: Words that announce contact details, in English, German, French and Spanish.
CONTEXT = "phone tel telephone mobile call fax contact reach mail email e-mail telefon anrufen kontakt téléphone appeler contacter teléfono llamar correo".split()

LABELERS = ("pattern", "gazetteer", "context")
#: Kinds the labelers vote on. On IP addresses and cards they abstain: nothing but their checks tells true from false ones.
VOTED = [k for k in KINDS if k not in ("ip", "card")]


#: Spans of a text added up one by one; longer lists are put together from parts, in time linear in their number.
PART = 64


def _spans(text: str, kind: str) -> Column:
    """All matches of a kind, left to right: start, end (code points), value, and up to 40 characters before."""
    pattern = {**STRICT, **LOOSE}[kind].replace("\\", "\\\\")
    hint = f"contains({text}, '{HINTS[kind]}')" if kind in HINTS else "true"
    none = "cast(array() AS array<struct<start:int,end:int,value:string,before:string>>)"
    # Each piece is the text before a match, and the match.
    pieces = f"arrays_zip(split({text}, '{pattern}', -1), regexp_extract_all({text}, '{pattern}', 0))"
    parts = f"transform(array({pieces}), p -> transform(sequence(0, (size(p) - 1) div {PART}), i -> slice(p, i * {PART} + 1, {PART})))[0]"
    length = "length(x.`0`) + coalesce(length(x.`1`), 0)"
    starts = f"""aggregate(parts, named_struct('at', 0, 'starts', cast(array() AS array<int>)),
        (a, part) -> named_struct('at', a.at + aggregate(part, 0, (n, x) -> n + {length}), 'starts', concat(a.starts, array(a.at))),
        a -> a.starts)"""
    found = f"""aggregate(part, named_struct('at', start, 'spans', {none}),
        (a, x) -> named_struct(
            'at', a.at + {length},
            'spans', CASE WHEN x.`1` IS NULL THEN a.spans ELSE concat(a.spans, array(named_struct(
                'start', a.at + length(x.`0`), 'end', a.at + length(x.`0`) + length(x.`1`),
                'value', x.`1`, 'before', right(x.`0`, 40)))) END),
        a -> a.spans)"""
    return F.expr(
        f"""CASE WHEN {hint} AND {text} RLIKE '{pattern}'
            THEN transform(array({parts}), parts -> flatten(zip_with(parts, {starts}, (part, start) -> {found})))[0]
            ELSE {none} END"""
    )


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """The checksum of card numbers."""
    turned = F.reverse(digits)

    def part(i: Column) -> Column:
        digit = F.substring(turned, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return F.when(digit > 9, digit - 9).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda a, i: a + part(i))
    return total % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _votes(kind: str, span: Column) -> list[Column]:
    """Votes of the labelers on a span of one of the kinds in ``VOTED``: pattern, gazetteer, context."""
    value = span["value"]
    if "email" in kind:
        strict = value.contains("@") | value.rlike(r"[\[(]at[\])].*[\[(]dot[\])]")
        listed = F.lower(F.regexp_extract(value, "([A-Za-z]+)$", 1)).isin(DOMAIN_ENDINGS)
    else:
        strict = value.startswith("+") | value.rlike(r"^\([0-9]{3}\)\x20[0-9]{3}-[0-9]{4}$|^([0-9]{3})([.-])[0-9]{3}\2[0-9]{4}$")
        listed = F.regexp_extract(_digits(value), "([0-9]{3})[0-9]{7}$", 1).isin(PHONE_PREFIXES)
    near = F.lower(span["before"]).rlike(r"(?:^|[^\p{L}])(?:" + "|".join(CONTEXT) + r")[^\p{L}]")
    return [strict, listed, near]


def find_candidates(df: DataFrame, text: str) -> DataFrame:
    """``df`` with one column of spans per kind (``_email`` and so on); strict ones are checked, loose ones overlap no strict one."""
    df = df.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    df = df.withColumns({f"_{k}": _spans("_text", k) for k in KINDS}).drop("_text")

    def valid(kind: str) -> Column:
        return F.filter(f"_{kind}", lambda s: _valid(kind, s["value"]))

    df = df.withColumns({f"_{k}": valid(k) for k in STRICT})

    def free(span: Column) -> Column:
        hit = F.lit(False)
        for k in STRICT:
            hit = hit | F.exists(f"_{k}", lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"]))
        return ~hit

    return df.withColumns({f"_{k}": F.filter(f"_{k}", free) for k in LOOSE})


def estimate_reliability(counts: dict[tuple[bool, ...], int], rounds: int = 50) -> list[tuple[float, float]]:
    """Expectation-maximisation over vote patterns and their counts.

    Returns how often each labeler votes yes on true and on false spans. Starts
    from mostly reliable labelers; a few imagined votes keep rates off 0 and 1.
    """
    rates = [(0.8, 0.2)] * len(LABELERS)
    for _ in range(rounds):
        truth = {votes: posterior(votes, rates) for votes in counts}
        true = sum(n * truth[v] for v, n in counts.items())
        false = sum(counts.values()) - true
        rates = [
            (
                (sum(n * truth[v] for v, n in counts.items() if v[i]) + 8) / (true + 10),
                (sum(n * (1 - truth[v]) for v, n in counts.items() if v[i]) + 2) / (false + 10),
            )
            for i in range(len(LABELERS))
        ]
    return rates


def posterior(votes: tuple[bool, ...], rates: list[tuple[float, float]]) -> float:
    """Probability that a span with these votes is personal data.

    Both outcomes are as likely beforehand: most candidates are strict ones, whose share of true spans says nothing about loose ones.
    """
    odds = 0.0
    for vote, (true, false) in zip(votes, rates):
        odds += math.log(true / false) if vote else math.log((1 - true) / (1 - false))
    return 1 / (1 + math.exp(-odds))


def train_classifier(counts: dict[tuple, int], rounds: int = 400) -> dict[str, list[float]]:
    """Per loose kind, a constant and weights of the votes: logistic regression on the estimated truth of all candidates.

    ``counts`` is keyed by kind and votes; each pattern of votes teaches as much as any other. The kinds share the weights and have
    constants of their own, held near zero so that a kind without candidates is judged by votes alone.
    """
    pooled: dict[tuple[bool, ...], int] = {}
    for (_, *votes), n in counts.items():
        pooled[tuple(votes)] = pooled.get(tuple(votes), 0) + n
    rates = estimate_reliability(pooled)
    common, weights, own = 0.0, [0.0] * len(LABELERS), dict.fromkeys(VOTED, 0.0)
    for _ in range(rounds):
        slope, slopes, owns = 0.0, [0.01 * w for w in weights], {k: 0.05 * v for k, v in own.items()}
        for kind, *votes in counts:
            logit = common + own[kind] + sum(w for w, v in zip(weights, votes) if v)
            error = (1 / (1 + math.exp(-logit)) - posterior(tuple(votes), rates)) / len(counts)
            slope += error
            owns[kind] += error
            slopes = [s + error * v for s, v in zip(slopes, votes)]
        common -= slope
        weights = [w - s for w, s in zip(weights, slopes)]
        own = {k: v - owns[k] for k, v in own.items()}
    return {k: [common + own[k], *weights] for k in LOOSE}


def count_votes(found: DataFrame) -> dict[tuple, int]:
    """How many candidates have each kind and votes: at most 8 per kind."""

    def voted(kind: str) -> Column:
        return F.transform(f"_{kind}", lambda s: F.struct(F.lit(kind).alias("kind"), *[v.alias(n) for n, v in zip(LABELERS, _votes(kind, s))]))

    votes = found.select(F.explode(F.concat(*map(voted, VOTED))).alias("v")).groupBy("v.kind", *[f"v.{n}" for n in LABELERS]).count()
    return {tuple(r[:-1]): r[-1] for r in votes.collect()}


def find_personal_data(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with ``strict`` and ``found``: arrays of spans (start, order, kind, end) by start, then kind.

    Positions are code points, end exclusive. ``strict`` holds what the strict
    patterns find, ``found`` also what the classifier accepts. Null and empty
    texts have no spans.
    """
    found = find_candidates(df, text)
    model = train_classifier(count_votes(found.select(*[f"_{k}" for k in KINDS])))

    def named(kind: str) -> Column:
        spans = F.col(f"_{kind}")
        if kind in LOOSE:
            constant, *weights = model[kind]

            def accepted(s: Column) -> Column:
                logit = F.lit(constant)
                for vote, weight in zip(_votes(kind, s), weights):
                    logit = logit + F.when(vote, F.lit(weight)).otherwise(F.lit(0.0))
                return logit >= 0

            spans = F.filter(spans, accepted)
        order = F.lit(KINDS.index(kind))
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), order.alias("order"), F.lit(kind).alias("kind"), s["end"].alias("end")))

    found = found.withColumn("strict", F.array_sort(F.concat(*map(named, STRICT))))
    found = found.withColumn("found", F.array_sort(F.concat("strict", *map(named, LOOSE))))
    return found.drop(*[f"_{k}" for k in KINDS])


def span_list(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the strict kinds, a digest of their spans, and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, STRICT), F.sha2(span_list("strict"), 256).alias("base_sha256"), span_list("found").alias("spans"))
