"""Token counts of whole texts for a SentencePiece model."""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smudge.llm.common import by_bytes
from smudge.session import read_table

#: Text bytes per call of the encoder, and characters from which a text is encoded in parts.
BATCH_BYTES = 1 << 20
PART_CHARS = 1 << 16
#: One blank between two other characters: the encoder starts a new piece there, whatever surrounds it.
BOUNDARY = re.compile(r"(?<=[^ ▁]) (?=[^ ▁])")


@functools.lru_cache(maxsize=2)
def _model(path: str):
    """The model, and whether a text may be split at blanks without a change of its tokens.

    That holds if the text is encoded as it stands behind one added blank, and no piece has a blank behind another
    character.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    inner = any("▁" in model.id_to_piece(i).lstrip("▁") for i in range(model.get_piece_size()))
    plain = model.encode("a  b ", out_type=str) == ["▁a", "▁", "▁b", "▁"] and model.encode("ﬁ") != model.encode("fi")
    return model, plain and not inner


def parts_of(text: str, size: int = PART_CHARS) -> list[str]:
    """``text`` in parts of about ``size`` characters, cut at blanks that always separate tokens."""
    parts, at = [], 0
    while len(text) - at > size and (cut := BOUNDARY.search(text, at + size)):
        parts.append(text[at : cut.start()])
        at = cut.end()
    return [*parts, text[at:]]


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) of every row.

    Texts are encoded whole, without begin, end or other added tokens; markers of special tokens inside a text are
    ordinary text. A null or empty text has no bytes and no tokens. Repeated rows give repeated results.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, splits = _model(model_file)
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            totals = np.zeros(len(texts), dtype=np.int64)
            for a, b in by_bytes(texts, BATCH_BYTES):
                parts, owners = [], []
                for k, one in enumerate(texts.slice(a, b - a).to_pylist(), a):
                    cut = parts_of(one) if splits else [one]
                    parts += cut
                    owners += [k] * len(cut)
                for at in range(0, len(parts), 256):
                    np.add.at(totals, owners[at : at + 256], [len(x) for x in model.encode(parts[at : at + 256], num_threads=1)])
            sizes = pc.cast(pc.binary_length(texts), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(totals)], ["doc_id", "n_bytes", "n_tokens"])

    chosen = docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string"))
    counted = chosen.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, sf_dir: str, model_file: str | None = None) -> DataFrame:
    """Token counts of every document.

    Without a ``model_file``, it is piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, sf_dir, "documents"), model_file)
