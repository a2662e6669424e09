"""How many tokens a text has, without keeping the tokens.

Texts are encoded inside Arrow functions, in batches of about equal bytes, and
nothing but lengths comes back.  A long text is cut where the tokenizer starts
a new piece anyway, so the counts of its parts add up to that of the whole
text, and a batch stays small whatever the length of a text.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hirescope.sources.feed import read_table

VOCABULARY = "byte_bpe_50k.json"
#: Tokens that a training sequence of the registered job takes.
TOKEN_LIMIT = 1_024
#: Bytes encoded at once, and characters from which a text is cut.
BATCH_BYTES = 1 << 20
PART_CHARS = 1 << 16

#: No tokenizer piece runs from a visible character into white space, or from a CJK character into a full stop.
WORD_END = re.compile("(?<=\\S)(?=[ \t\n\r])|(?<=[一-龥ぁ-ゖァ-ヺ가-힣])(?=[、。，])")
#: SentencePiece writes a single space between words as the start of the next word, as it does at a text's start.
WORD_GAP = re.compile("(?<=[a-z]) (?=[a-z])")


def parts(text: str, border: re.Pattern[str], size: int = PART_CHARS) -> Iterator[str]:
    """``text`` cut at the first ``border`` after each ``size`` characters; what the border matches is left out."""
    at = 0
    while len(text) - at > size and (cut := border.search(text, at + size)):
        yield text[at:cut.start()]
        at = cut.end()
    yield text[at:]


@functools.lru_cache(maxsize=4)
def encoder(vocabulary: bytes, sentence_pieces: bool) -> tuple[Callable[[list[str]], list[int]], re.Pattern[str]]:
    """A function texts -> token counts for the file's content, and where it lets a text be cut."""
    if sentence_pieces:
        model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
        return lambda texts: list(map(len, model.encode(texts, num_threads=1))), WORD_GAP
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: list(map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))), WORD_END


def count_tokens(texts: pa.Array, vocabulary: bytes, sentence_pieces: bool = False,
                 batch_bytes: int = BATCH_BYTES, part_chars: int = PART_CHARS) -> np.ndarray:
    """The number of tokens of each text; 0 for a null."""
    count, border = encoder(vocabulary, sentence_pieces)
    totals = np.zeros(len(texts), np.int64)
    waiting: list[str] = []
    owners: list[int] = []
    held = 0

    def flush() -> None:
        np.add.at(totals, owners, count(waiting))
        waiting.clear()
        owners.clear()

    for i, text in enumerate(texts):
        for part in parts(text.as_py() or "", border, part_chars):
            waiting.append(part)
            owners.append(i)
            held += len(part.encode())
            if held >= batch_bytes:
                flush()
                held = 0
    if waiting:
        flush()
    return totals


def token_count(vocabulary: str | None = None) -> Callable[[str | Column], Column]:
    """A column function: text -> number of tokens, without any begin or end token; 0 for a null.

    ``vocabulary`` is a file of the tokenizers library (.json) or of
    sentencepiece (.model), by default the 50k byte-level one in $TOKENIZER_DIR.
    It is read here and travels with the job.  Special tokens' strings in a text
    count as the library takes them by default.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, "rb") as file:
        content = file.read()
    sentence_pieces = path.endswith(".model")

    @F.arrow_udf("long")
    def counts(texts: pa.Array) -> pa.Array:
        return pa.array(count_tokens(texts, content, sentence_pieces), pa.int64())

    return counts.asNondeterministic()  # so that the planner does not run it once for each use


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one sequence of TOKEN_LIMIT tokens."""
    docs = read_table(spark, folder, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_count()("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
