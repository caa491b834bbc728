"""Token ids of whole texts, cut into pieces that fit a training sequence."""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smudge.llm.common import by_bytes, split_words

#: Text bytes that a Python worker encodes at a time, and distinct parts of words from which it starts to forget.
SLICE_BYTES = 12 << 20
KNOWN_PARTS = 800_000
#: Letters and marks that every step of the tokenizer treats one by one; most words are letters, then marks.
LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]"
MARKS = "[.,;:!?*#$%&|]"
PLAIN = re.compile(f"{LETTERS}+")


@functools.lru_cache(maxsize=2)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, so that a text's ids are its words' ids in a row.

    Most words are a run of letters and closing marks. The tokenizer lower-cases letters and encodes both parts apart,
    so each distinct part is encoded once and remembered.
    """

    def __init__(self, path: str):
        self.tokenizer = _tokenizer(path)
        self.known: dict[str, bytes] = {"": b""}
        marks = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.ends_word = np.array([m.endswith("</w>") for m in marks])

    def learn(self, parts: list[str]) -> None:
        """Encode new parts: those of letters many at a time, as the marks of word ends tell their ids apart."""
        letters = [p for p in parts if p.isalpha() and PLAIN.fullmatch(p)]
        rest = [p for p in parts if not (p.isalpha() and PLAIN.fullmatch(p))]
        for at in range(0, len(letters), 1000):
            some = letters[at : at + 1000]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, dtype="<u4")
            ends = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
            if len(ends) == len(some):
                raw = ids.tobytes()
                self.known.update(zip(some, (raw[x:y] for x, y in zip([0, *ends], ends))))
            else:
                rest += some
        for part, got in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self.known[part] = np.array(got.ids, dtype="<u4").tobytes()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text's ids begin (one entry more)."""
        dictionary, codes, starts = split_words(texts)
        split = pc.extract_regex(dictionary, f"^(?P<letters>{LETTERS}+)(?P<marks>{MARKS}*)$")
        heads = pc.coalesce(pc.utf8_lower(pc.struct_field(split, "letters")), dictionary)
        tails = pc.fill_null(pc.struct_field(split, "marks"), "")
        parts = pa.concat_arrays([heads, tails]).dictionary_encode()
        names = parts.dictionary.to_pylist()
        if len(self.known) > KNOWN_PARTS:
            self.known = {"": b""}
        self.learn([p for p in names if p not in self.known])
        found = [self.known[p] for p in names]
        ids = np.frombuffer(b"".join(found), dtype="<u4")
        size = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4
        first = np.cumsum(size) - size
        both = np.asarray(parts.indices).reshape(2, -1)[:, codes].T.ravel()  # each word's letters, then its marks
        each = size[both]
        ends = np.concatenate([[0], np.cumsum(each)])
        places = np.repeat(first[both] - ends[:-1], each) + np.arange(ends[-1])
        return ids[places], ends[2 * starts]


def token_pieces(docs: DataFrame, tokenizer_file: str, max_tokens: int = 4096, end_id: int = 1, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Each document's token ids, closed by ``end_id``, in pieces of at most ``max_tokens``.

    Returns doc_id, piece (from 0), start (ids of the document before the piece), length, and token_ids: the ids as
    little-endian unsigned 32-bit numbers. Only documents of more than ``max_tokens`` ids are cut, and only their
    last piece may be shorter. A null text counts as empty and gives one piece that holds ``end_id`` alone. Repeated
    rows give repeated pieces. The tokenizer must treat white space as a mere separator.
    """
    schema = "doc_id long, piece int, start long, length long, token_ids binary"
    names = ["doc_id", "piece", "start", "length", "token_ids"]
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_file)
        for batch in batches:
            for a, b in by_bytes(batch.column(1), SLICE_BYTES):
                ids, starts = encoder(batch.column(1).slice(a, b - a))
                rows: list[tuple] = []
                for key, x, y in zip(batch.column(0).slice(a, b - a).to_pylist(), starts[:-1].tolist(), starts[1:].tolist()):
                    whole = ids[x:y].tobytes() + end
                    for k, at in enumerate(range(0, len(whole), 4 * max_tokens)):
                        part = whole[at : at + 4 * max_tokens]
                        rows.append((key, k, at // 4, len(part) // 4, part))
                columns = zip(*rows)
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string")).mapInArrow(encode, schema)
