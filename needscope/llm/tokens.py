"""Tokenize documents with a Hugging Face tokenizer file and split the ids into chunks that fit a sequence."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from needscope.llm.tasks import Rows, batch_by_weight, map_rows
from needscope.sources.files import FileSystemClient

ID_TYPE = np.dtype("<u4")

_TEXT_BATCH_SIZE = 1024 * 1024
_WORD_BATCH_SIZE = 200
_WORD_CACHE_SIZE = 400_000
_SEPARATOR = " ~ "
_PROBE = " It's 12  o'clock,\tÉva!\r\n\x0b\x0ć ok "


def tokenize_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_length: int,
    by_word: bool = False,
) -> DataFrame:
    """Encode each ``text`` without special tokens, append ``end_id``, and split into chunks of ``max_length``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset), ``length`` and ``ids``, packed as
    little-endian unsigned 32-bit integers. Only a document's last chunk may be shorter than ``max_length``.

    ``by_word`` caches token ids per word on each worker, which gives the same ids several times faster. It requires
    a tokenizer that drops whitespace and never merges across it. Other tokenizers raise ``ValueError``.

    A null or empty text produces only ``end_id``. Every row is encoded, including duplicates and rows with a
    null id. Other columns are ignored.
    """
    tokenizer_json = FileSystemClient(docs.sparkSession).read_text(tokenizer_path)
    if by_word and Encoder(tokenizer_json, True).encode([_PROBE]) != Encoder(
        tokenizer_json, False
    ).encode([_PROBE]):
        raise ValueError(
            f"{tokenizer_path} encodes white space, so it cannot be applied word by word"
        )
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"arguments": (tokenizer_json, by_word)}
    )
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit(""))
    )
    tokenize = partial(
        _tokenize_rows, shared=broadcast_state, end_id=end_id, max_length=max_length
    )
    return map_rows(
        texts, tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


class Encoder:
    """Tokenizer wrapper that returns packed token ids, with an optional bounded per-word cache."""

    def __init__(self, tokenizer_json: str, by_word: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words: dict[str, bytes] | None = {} if by_word else None
        self._separator = self._encoded(_SEPARATOR)

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Return the packed token ids of each text."""
        if self._words is None:
            return list(map(self._encoded, texts))
        word_lists = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        dict_encoded = word_lists.flatten().dictionary_encode()
        ids = pa.array(
            self._remembered(
                dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
            ),
            pa.binary(),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                word_lists.offsets, ids.take(dict_encoded.indices)
            ),
            b"",
        ).to_pylist()

    def _remembered(self, words: list[str]) -> list[bytes]:
        if len(self._words) > _WORD_CACHE_SIZE:
            # Frequent words tend to be cached early, so evict the newest entries first.
            while len(self._words) > 0.9 * _WORD_CACHE_SIZE:
                self._words.popitem()
        ids_per_word = list(map(self._words.get, words))
        cache_misses = [i for i, ids in enumerate(ids_per_word) if ids is None]
        for start in range(0, len(cache_misses), _WORD_BATCH_SIZE):
            indices = cache_misses[start : start + _WORD_BATCH_SIZE]
            for i, ids in zip(
                indices,
                self._encoded_together([words[i] for i in indices]),
                strict=True,
            ):
                ids_per_word[i] = self._words[words[i]] = ids
        return ids_per_word

    def _encoded(self, text: str) -> bytes:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, ID_TYPE).tobytes()

    def _encoded_together(self, words: list[str]) -> list[bytes]:
        """Encode words in a single call for speed, or one at a time if any of them contains the separator's id."""
        if len(self._separator) == ID_TYPE.itemsize:
            packed = self._encoded(_SEPARATOR.join(words))
            boundaries = np.flatnonzero(
                np.frombuffer(packed, ID_TYPE)
                == np.frombuffer(self._separator, ID_TYPE)
            )
            if len(boundaries) == len(words) - 1:
                ends = [*(boundaries * ID_TYPE.itemsize).tolist(), len(packed)]
                return [
                    packed[start:end]
                    for start, end in zip(
                        [0, *((boundaries + 1) * ID_TYPE.itemsize).tolist()], ends
                    )
                ]
        return list(map(self._encoded, words))


def _tokenize_rows(rows: Rows, shared: Broadcast, end_id: int, max_length: int) -> Rows:
    # Workers reuse a broadcast value across tasks, so storing the encoder there preserves its word cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = Encoder(*shared.value["arguments"])
    end_token = np.array(end_id, ID_TYPE).tobytes()
    id_size = ID_TYPE.itemsize
    for batch in batch_by_weight(rows, lambda row: len(row[1]) + 100, _TEXT_BATCH_SIZE):
        doc_ids, texts = zip(*batch)
        for doc_id, encoded in zip(doc_ids, shared.value["encoder"].encode(texts)):
            ids = encoded + end_token
            for chunk_index, start in enumerate(
                range(0, len(ids) // id_size, max_length)
            ):
                chunk = ids[start * id_size : (start + max_length) * id_size]
                yield doc_id, chunk_index, start, len(chunk) // id_size, chunk
