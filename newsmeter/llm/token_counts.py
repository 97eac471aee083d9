"""Count the tokens of texts under a sentencepiece BPE vocabulary.

Merges never cross a space that follows another character, so a text falls into
words that are merged on their own.  Before the job starts, every vocabulary
string is encoded alone; the words that give one token need no merging and count
as one.  The model merges the other words, each once in a batch of texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What the vocabulary writes for a space.
SPACE = "▁"
WORD = re.compile(r" *[^ ]+| +$")


def whole_tokens(model: sentencepiece.SentencePieceProcessor) -> frozenset[str]:
    """Words that the model encodes as one token when a space precedes them.

    Raises ValueError for a model whose tokens cross from one word to the next, or
    that changes spaces: words could not be counted alone then.
    """
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any(SPACE in piece.lstrip(SPACE) for piece in pieces) or model.normalize(" a  b ") != "  a  b ".replace(" ", SPACE):
        raise ValueError("the tokens of this model do not keep to words")
    words = [piece[1:] for piece in pieces if piece.startswith(SPACE) and len(piece) > 1]
    return frozenset(word for word, tokens in zip(words, model.encode(words)) if len(tokens) == 1) | {""}


def split_words(text: str) -> list[str]:
    """Words of a text, each without the one space before it; further spaces stay with the word that follows."""
    text = text.replace(SPACE, " ")
    if not text:
        return []
    if "  " in text or text[0] == " " or text[-1] == " ":
        return [word[1:] for word in WORD.findall(" " + text)]
    return text.split(" ")


def count_batch(texts: list[str], model: sentencepiece.SentencePieceProcessor, whole: frozenset[str]) -> list[int]:
    """Number of tokens of every text."""
    words = [split_words(text) for text in texts]
    others = list(set(chain.from_iterable(words)) - whole)
    tokens = dict.fromkeys(whole, 1)
    tokens.update(zip(others, map(len, model.encode(others, num_threads=1))))
    return [sum(map(tokens.__getitem__, found)) for found in words]


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """One row per document row: doc_id, n_bytes (UTF-8) and n_tokens, without begin or end tokens.

    ``model_file`` is read here and its content sent to the executors.  A null text
    counts as empty and has no tokens; texts of any length are counted whole.
    Repeated rows stay repeated, no documents give an empty result, and other columns
    are ignored.
    """
    with open(model_file, "rb") as file:
        content = file.read()
    whole = whole_tokens(sentencepiece.SentencePieceProcessor(model_proto=content))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        for batch in batches:
            tokens = count_batch(batch.column("text").to_pylist(), model, whole)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return rows.mapInArrow(count, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")
