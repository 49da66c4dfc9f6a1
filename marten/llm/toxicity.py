"""Toxicity of whole texts by a weighted finite-state grammar over clauses.

A first transducer turns words into symbols: insult, threat, target, negation,
reported speech. Three more read a clause's symbols in step: one waits for
reported speech, one for negations, one for targets. Composed, they tell apart
insults and threats that are plain, aimed at someone, negated, or reported, and
give each a weight. The score adds up the weights of the matched clauses of each
kind, not words.

Some insults describe things as well ("the trash is collected on Monday").
They weigh half unless aimed at someone, and nothing in a text that insults
in no other words.

Insults are a short list of common ones plus words and word beginnings that
labelled texts show to be toxic; the weight of each kind of clause is learned
from the same texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marten.llm.schemas import extended
from marten.sources.tables import read_table

#: Labelled texts the grammar learns from, at most.
TRAINING_TEXTS = 10_000
#: Learned words and word beginnings, at most.
LEARNED_WORDS = 5_000

#: Words by symbol, in English, German, French and Spanish.
INSULTS = frozenset(
    "idiot moron stupid scum loser trash worthless pathetic disgusting clown "
    "idioten trottel dumm abschaum versager "
    "imbécile crétin débile ordure minable "
    "idiota imbécil estúpido basura escoria".split()
)
#: Insults that describe things as well.
OF_THINGS = frozenset("stupid trash worthless pathetic disgusting dumm ordure minable débile estúpido basura".split())
THREATS = frozenset(
    "kill hurt destroy punch strangle töten umbringen verletzen zerstören tuer frapper détruire matar golpear destruir".split()
)
TARGETS = frozenset("you your he she they them du ihr euch sie tu toi vous ils elles tú usted ustedes ellos ellas".split())
NEGATIONS = frozenset("not no never nobody isn aren nicht kein keine nie pas jamais aucun nunca ningún jamás".split())
REPORTS = frozenset(
    "said says wrote claimed quoted reported sagte schrieb behauptete zitierte dit écrit affirmé cité dijo escribió afirmó citó".split()
)

KINDS = ("insult", "insult aimed", "insult negated", "insult reported", "threat", "threat aimed", "threat negated", "threat reported")
#: Weights of the kinds before anything is learned, behind the constant. A threat needs a target to count for much.
FIRST_WEIGHTS = np.array([-3.5, 5.0, 6.0, 2.0, 2.0, 0.0, 2.0, 0.0, 0.0])

_TOKEN = re.compile(r"[^\W\d_]+|[.!?;:\n]")


class _Lexicon(dict):
    """The word transducer: symbol of a token, remembered for the tokens of a batch. Clause ends are '.'."""

    def __init__(self, learned: frozenset[str]):
        super().__init__({c: "." for c in ".!?;:\n"})
        self.learned = learned
        for symbol, words in (("r", REPORTS), ("n", NEGATIONS), ("t", TARGETS), ("T", THREATS), ("I", INSULTS), ("i", OF_THINGS)):
            self.update(dict.fromkeys(words, symbol))

    def __missing__(self, word: str) -> str:
        known = word in self.learned or any(word[:n] + "*" in self.learned for n in (4, 5, 6) if len(word) >= n)
        self[word] = symbol = "I" if known else " "
        return symbol


#: Words over which a negation or a target reaches an offence.
REACH = 3


class _Grammar(dict):
    """The composed transducers of a clause: next state and (kind, weight) of the offences decided, by state and symbol.

    A state holds whether speech is reported, how many words ahead the last
    negation and the last target still reach, and the offences that wait for a
    target, each with the words it still waits. Steps are worked out when first taken.
    """

    START = (False, 0, 0, ())

    def __missing__(self, key: tuple) -> tuple:
        (reported, negated, aimed, waiting), symbol = key
        out = []

        def decide(offence: str, kind: int) -> None:
            out.append((kind + 4 * (offence == "T"), 0.5 if offence == "i" and kind != 1 else 1.0))

        if symbol in "t.":
            for offence, _ in waiting:
                decide(offence, int(symbol == "t"))
            waiting = ()
        for offence, left in waiting:
            if left == 1:
                decide(offence, 0)
        waiting = tuple((offence, left - 1) for offence, left in waiting if left > 1)
        if symbol in "IiT":
            if reported or negated or aimed:
                decide(symbol, 3 if reported else 2 if negated else 1)
            else:
                waiting += ((symbol, REACH),)
        state = reported or symbol == "r", REACH if symbol == "n" else max(0, negated - 1), REACH if symbol == "t" else max(0, aimed - 1), waiting
        self[key] = step = (self.START if symbol == "." else state, tuple(out))
        return step


_GRAMMAR = _Grammar()
_OFFENCE, _BLANKS = re.compile("[IiT]"), re.compile(f" {{{REACH + 1},}}")


def clause_kinds(symbols: str) -> Counter:
    """Weight of a text's clauses of each kind, from its symbols. A clause weighs at most 1 per kind.

    An offence is reported after a reporting word anywhere before it, negated
    by one of the three words before it, and aimed by a target within three words.
    """
    found: Counter = Counter()
    for clause in symbols.split("."):
        if not _OFFENCE.search(clause):
            continue
        state, kinds = _Grammar.START, {}
        # Beyond their reach, further blanks change nothing.
        for symbol in _BLANKS.sub(" " * REACH, clause) + ".":
            state, decided = _GRAMMAR[state, symbol]
            for kind, weight in decided:
                kinds[kind] = min(1.0, kinds.get(kind, 0.0) + weight)
        found.update(kinds)
    return found


def text_features(text: str | None, lexicon: _Lexicon) -> np.ndarray:
    """Logarithms of the weights of a text's clauses of each of ``KINDS``."""
    words = _TOKEN.findall((text or "").lower())
    symbols = "".join(map(lexicon.__getitem__, words))
    out = np.zeros(len(KINDS))
    if _OFFENCE.search(symbols):
        kinds = clause_kinds(symbols)
        if "I" not in symbols and 1 not in kinds and len({w for w, symbol in zip(words, symbols) if symbol == "i"}) < 2:
            # One word that may well be about a thing.
            kinds = {kind: weight for kind, weight in kinds.items() if kind >= 4}
        for kind, weight in kinds.items():
            out[kind] = np.log2(1 + weight)
    return out


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and word beginnings with the toxic and all texts of a task that hold them."""
    toxic, every = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            words = {w for w in _TOKEN.findall((text or "").lower()) if len(w) > 2}
            terms = words | {w[:n] + "*" for w in words for n in (4, 5, 6) if len(w) >= n}
            every.update(terms)
            if label:
                toxic.update(terms)
    terms = list(every)
    yield pa.RecordBatch.from_arrays(
        [pa.array(terms, pa.string()), pa.array([toxic[t] for t in terms], pa.int64()), pa.array([every[t] for t in terms], pa.int64())],
        names=["term", "toxic", "n"],
    )


def _fit(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, held near the first weights."""
    x = np.column_stack([np.ones(len(features)), features])
    weights = FIRST_WEIGHTS.copy()
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - labels) + 0.5 * (weights - FIRST_WEIGHTS)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(x.shape[1])
        weights = weights - np.linalg.solve(curve, slope)
    return weights


def learn(texts: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", most: int = TRAINING_TEXTS):
    """Learned words and the weights of clause kinds from at most ``most`` labelled texts, chosen by a hash of their key.

    Rows without a label or key are left out. Without any labelled text the first weights hold.
    """
    chosen = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(key, F.col(label).cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64(key), key).limit(most)
    sample = texts.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key).select("text", "toxic")
    counted = sample.mapInArrow(_terms, "term string, toxic long, n long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    # The lower end of the share of toxic texts among those with the term must be well above one half.
    z, share = 2.5, F.col("toxic") / F.col("n")
    low = (share + z * z / (2 * F.col("n")) - z * F.sqrt(share * (1 - share) / F.col("n") + z * z / (4 * F.col("n") * F.col("n")))) / (1 + z * z / F.col("n"))
    best = counted.where("toxic >= 5").withColumn("low", low).where("low > 0.55").orderBy(F.desc("low"), "term").limit(LEARNED_WORDS)
    learned = frozenset(r["term"] for r in best.select("term").collect())

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lexicon = _Lexicon(learned)
            rows = [text_features(t, lexicon).tolist() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column("toxic")], names=["features", "toxic"])

    found = sample.mapInArrow(features, "features array<double>, toxic int").collect()
    if not found:
        return learned, FIRST_WEIGHTS
    return learned, _fit(np.array([r["features"] for r in found]), np.array([r["toxic"] for r in found], float))


def score_texts(df: DataFrame, model, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """``df`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on), replaced where present.

    Null and empty texts have no clauses and get the score of a text without offence.
    """
    learned, weights = model
    df = df.drop("score", "predicted")
    schema = extended(df, "score double, predicted int")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            lexicon = _Lexicon(learned)
            x = np.array([text_features(t, lexicon) for t in whole.column(whole.schema.get_field_index(text)).to_pylist()]).reshape(-1, len(KINDS))
            p = 1 / (1 + np.exp(-np.clip(weights[0] + x @ weights[1:], -30, 30)))
            added = [pa.array(p, pa.float64()), pa.array((p >= threshold).astype(np.int32))]
            yield pa.RecordBatch.from_arrays([*whole.columns, *added], names=schema.names)

    return df.mapInArrow(score, schema)


def held_out(key: str, parts: int, part: int):
    """True for rows kept from learning: the CRC-32 of the key, written as text, leaves ``part`` when divided by ``parts``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts == part


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document. A quarter of the documents is held out from learning."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    model = learn(documents, read_table(spark, folder, "labels").where(~held_out("doc_id", 4, 2)))
    scored = score_texts(documents, model)
    return scored.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score", "predicted")
