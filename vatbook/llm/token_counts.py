"""Count the tokens of texts under a unigram segmentation, with work shared between words.

A word's best segmentation is found by dynamic programming: the best score of
each prefix follows from those of shorter prefixes. The distinct words of a
batch go through a trie, so each prefix that several words share is scored
once, and the nodes where words end store their token counts.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vatbook.llm.words import text_chunks

CACHED_WORDS = 1_000_000
SPACE = "▁"

# A pre-token is the blanks before a word and the word; pieces do not cross its bounds.
_PRE_TOKENS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PrefixScorer:
    """Token counts of words under a vocabulary of scored pieces.

    A character in no piece counts as one token for each of its UTF-8 bytes,
    at a score below that of any piece.
    """

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.longest = max(map(len, pieces), default=1)
        self.unknown = min(pieces.values(), default=0.0) - 10.0

    def count(self, words: Iterable[str]) -> Iterator[tuple[str, int]]:
        """Each word with its token count, in sorted order: a walk through the words' trie.

        The path from the root to the current node is kept as the best score
        and token count of every prefix.
        """
        best, counts, last = [0.0], [0], ""
        for word in sorted(words):
            shared = len(os.path.commonprefix((last, word)))
            del best[shared + 1:], counts[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                size = len(word[end - 1].encode())
                top, n = best[end - 1] + self.unknown * size, counts[end - 1] + size
                for start in range(max(0, end - self.longest), end):
                    score = self.pieces.get(word[start:end])
                    if score is not None and best[start] + score > top:
                        top, n = best[start] + score, counts[start] + 1
                best.append(top)
                counts.append(n)
            last = word
            yield word, counts[-1]


def read_pieces(path: str) -> dict[str, float]:
    """Pieces of a sentencepiece BPE file with log probabilities, without control, byte and unused pieces.

    Such a file gives each piece's negative rank instead of a probability; by
    Zipf's law, the probability falls as the rank grows.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    skipped = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    return {model.id_to_piece(i): -math.log(2 - model.get_score(i)) for i in range(model.get_piece_size()) if not skipped(i)}


def count_tokens(documents: DataFrame, pieces: dict[str, float], *, text: str = "text") -> DataFrame:
    """The documents without their text, with n_tokens.

    A blank counts as part of the word after it, and a text begins as if after
    a blank. Null and empty texts have no tokens. Repeated rows are kept.
    """
    shared = documents.sparkSession.sparkContext.broadcast(pieces)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer, known = PrefixScorer(shared.value), {}
        for batch in batches:
            totals = []
            for chunk in text_chunks(batch.column(text)):
                data = chunk.data.tobytes()
                split = [_PRE_TOKENS.findall(SPACE + data[a:b].decode().replace(" ", SPACE)) if a < b else []
                         for a, b in zip(chunk.offsets[:-1].tolist(), chunk.offsets[1:].tolist())]
                if len(known) > CACHED_WORDS:
                    known.clear()
                known.update(scorer.count(set().union(*split).difference(known)))
                totals += [sum(map(known.__getitem__, words)) for words in split]
            kept = batch.remove_column(batch.schema.get_field_index(text))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(totals, pa.int64())], [*kept.schema.names, "n_tokens"])

    documents = documents.drop("n_tokens")
    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema if f.name != text]
    return documents.mapInArrow(count, ", ".join([*schema, "n_tokens long"]))


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Token count of every document under the public 32,000-piece vocabulary."""
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"), pieces)
