"""Byte-level BPE encoding and decoding with a local rank file.

``encode`` turns each text into its token ids and ``decode`` turns ids back into
the exact bytes. Ids are kept as one binary value per text, little-endian
unsigned 32-bit integers, the packed form that training readers map directly.

Texts are encoded whole. A text beyond ``PIECE_CHARS`` is cut where the split
pattern must end a match anyway, so the ids are those of the uncut text: after a
letter or digit that a blank follows, and around blank runs so long that the
regular expression engine would overflow.

A null text encodes as an empty one. Empty tables give empty results, and every
row is handled on its own, so repeated rows give repeated results.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm.arrow import batch_udf

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# The pattern published with the rank file.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PIECE_CHARS = 200_000
LONG_BLANKS = regex.compile(r"\p{White_Space}{20000,}")
SAFE_CUT = regex.compile(r"(?<=[\p{L}\p{N}])(?=[ \n])")


def read_ranks(path: str | None = None) -> bytes:
    """The content of a rank file; by default ``RANK_FILE`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


def encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "corpus",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
        special_tokens={},
    )


def pieces(text: str, limit: int = PIECE_CHARS) -> Iterator[tuple[str, bool]]:
    """Consecutive parts of ``text`` and whether the part is a single match of blanks."""
    start = 0
    runs = [(m.start(), m.end()) for m in LONG_BLANKS.finditer(text)] if len(text) > limit else []
    for run_start, run_end in [*runs, (len(text), len(text))]:
        while run_start - start > limit:
            cut = SAFE_CUT.search(text, start + limit, run_start)
            if cut is None:
                break
            yield text[start : cut.start()], False
            start = cut.start()
        if run_start > start:
            yield text[start:run_start], False
        # The last blank before other text belongs to the next match.
        start = run_end if run_end == len(text) else run_end - 1
        if start > run_start:
            yield text[run_start:start], True


def encode_text(enc: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a whole text as unsigned 32-bit integers."""
    ids = [
        np.array(enc._encode_single_piece(part), dtype=np.uint32)
        if blank
        else enc.encode_to_numpy(part, disallowed_special=())
        for part, blank in pieces(text)
    ]
    return np.concatenate(ids) if ids else np.empty(0, dtype=np.uint32)


def encode(text: Column, ranks: bytes) -> Column:
    """Packed token ids of a text column."""

    def start():
        enc = encoding(ranks)
        return lambda texts: pa.array(
            [encode_text(enc, t.as_py() or "").astype("<u4").tobytes() for t in texts],
            pa.binary(),
        )

    return batch_udf(start, "binary")(text)


def decode(ids: Column, ranks: bytes) -> Column:
    """The bytes that packed token ids stand for; null ids give no bytes."""

    def start():
        enc = encoding(ranks)
        return lambda packed: pa.array(
            [enc.decode_bytes(np.frombuffer(p.as_py() or b"", dtype="<u4").tolist()) for p in packed],
            pa.binary(),
        )

    return batch_udf(start, "binary")(ids)


def tokenize(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """``docs`` with the text replaced by ``token_ids`` and ``n_tokens``."""
    kept = [docs[c] for c in docs.columns if c not in (text, "token_ids", "n_tokens")]
    out = docs.select(*kept, encode(docs[text], ranks).alias("token_ids"))
    return out.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of every document."""
    ranks = read_ranks()
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return tokenize(docs, ranks).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(decode(F.col("token_ids"), ranks), 256).alias("decoded_sha256"),
    )
