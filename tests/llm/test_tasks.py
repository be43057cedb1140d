import numpy as np
import pyarrow as pa

from funnelhouse.llm import tasks
from funnelhouse.llm.arrays import Ragged, WordCache


def test_worker_cache_evicts_objects_unused_by_last_task():
    cached = tasks.get_or_build_cached(list, "ab")
    tasks._release_worker_memory()
    assert tasks.get_or_build_cached(list, "ab") is cached
    tasks._release_worker_memory()
    tasks._release_worker_memory()
    assert tasks.get_or_build_cached(list, "ab") is not cached


def test_full_word_cache_evicts_old_words_and_returns_correct_ids():
    cache_misses = []

    def encode(words):
        cache_misses.extend(words)
        return Ragged.of_sizes(np.array(words, np.int32), np.ones(len(words), int))

    cache = WordCache(encode, max_bytes=1000)
    for batch_index in [*range(1, 30), 1]:
        token_ids = [0, *range(10 * batch_index, 10 * batch_index + 10)]
        assert (
            cache.token_ids(pa.array(map(str, token_ids))).values.tolist() == token_ids
        )
    assert (cache_misses.count("0"), cache_misses.count("10")) == (1, 2)
