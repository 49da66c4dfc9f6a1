"""Token counts of whole texts, as a public tokenizer's own library gives them.

Huge texts are encoded in overlapping chunks and spliced where two neighbouring
encodings start a token at the same place behind white space. The tokenizer
drops white space before it merges, so nothing on one side of such a place can
change a token on the other: the spliced count equals that of the whole text.
The same holds at every space, so shorter texts are counted word by word, and
each distinct word is encoded once per task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marten.llm.schemas import extended
from marten.sources.tables import read_table

#: Characters from which a text counts as huge, of a chunk, and of the first overlap tried.
HUGE_CHARS, CHUNK_CHARS, OVERLAP_CHARS = 50_000, 20_000, 200

#: Distinct words whose counts a task remembers at a time.
REMEMBERED_WORDS = 400_000


def _starts(tokenizer, text: str, offset: int) -> list[int]:
    """Where the tokens of ``text`` start, moved by ``offset``."""
    encoded = tokenizer.encode(text, add_special_tokens=False)
    return [offset + start for start, _ in encoded.offsets]


def _meeting(text: str, left: list[int], right: list[int]) -> int | None:
    """The first place behind white space where both encodings start a token."""
    behind_space = (at for at in sorted(set(left) & set(right)) if at and text[at - 1] in " \n\r\t")
    return next(behind_space, None)


def count_spliced(tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of ``text`` from overlapping chunks. An overlap without a common boundary is widened until it has one or the text ends."""
    total, begin, end = 0, 0, min(chunk, len(text))
    left = _starts(tokenizer, text[:end], 0)
    while end < len(text):
        width, cut = overlap, None
        while cut is None:
            back = max(begin, end - width)
            stop = min(len(text), end + max(chunk, width))
            right = _starts(tokenizer, text[back:stop], back)
            # The last token of the left chunk may be cut, so it can't vouch for a boundary after it.
            cut = _meeting(text, [at for at in left if begin < at < end], [at for at in right if at > back])
            if cut is None and back == begin:
                # The whole left chunk is overlapped: the right encoding, which starts at the same place, replaces it.
                break
            width *= 4
        if cut is not None:
            total += sum(at < cut for at in left)
            right = [at for at in right if at >= cut]
            begin = cut
        left, end = right, stop
    return total + len(left)


class _WordCounts(dict):
    """Token count by word; unknown words are encoded in one call a batch."""

    def __init__(self, tokenizer, most: int):
        super().__init__({"": 0})
        self.tokenizer, self.most = tokenizer, most

    def count(self, texts: list[str]) -> list[int]:
        words = [t.replace("\n", " ").replace("\t", " ").split(" ") for t in texts]
        if len(self) > self.most:
            self.clear()
            self[""] = 0
        new = list(set().union(*words) - self.keys())
        for word, encoded in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self[word] = len(encoded)
        return [sum(map(self.__getitem__, w)) for w in words]


def count_tokens(df: DataFrame, tokenizer_file: str, text: str = "text", limit: int = 2048) -> DataFrame:
    """``df`` without its text column, plus ``n_bytes``, ``n_tokens`` and ``over_limit`` (more tokens than ``limit``).

    ``tokenizer_file`` is a JSON file of the ``tokenizers`` library whose
    tokenizer drops white space, and must exist on every executor. Null texts
    count as empty: no bytes, no tokens. Strings of special tokens inside a
    text are one token each; none are added. Columns named as the new ones are
    replaced.
    """
    added = ["n_bytes", "n_tokens", "over_limit"]
    kept = [c for c in df.columns if c != text and c not in added]
    schema = extended(df.select(*kept), "n_bytes long, n_tokens long, over_limit boolean")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        known = _WordCounts(tokenizer, REMEMBERED_WORDS)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                texts = [t or "" for t in batch.column("_text").to_pylist()]
                short = iter(known.count([t for t in texts if len(t) < HUGE_CHARS]))
                tokens = [next(short) if len(t) < HUGE_CHARS else count_spliced(tokenizer, t) for t in texts]
                columns = [batch.column(c) for c in kept] + [
                    pa.array([len(t.encode()) for t in texts], pa.int64()),
                    pa.array(tokens, pa.int64()),
                    pa.array([n > limit for n in tokens], pa.bool_()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, *added])

    return df.select(*kept, F.col(text).alias("_text")).mapInArrow(count, schema)


def document_token_counts(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Tokens of every document; the tokenizer defaults to ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), path)
