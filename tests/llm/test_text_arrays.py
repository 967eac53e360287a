"""Words, hashes and slices against plain Python."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from fantasy_spark.llm.text_arrays import ALPHANUMERIC, NOT_SPACE, text_slices, words

TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="aB9 .\n\té東", max_size=30)), max_size=8)


@given(TEXTS, st.sampled_from([1, 20, 1 << 20]))
def test_words_are_those_of_a_regular_expression(texts, limit):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    seen: dict[int, str] = {}
    for kind, pattern in ((NOT_SPACE, r"[^\x20\x09-\x0D]+"), (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")):
        row = 0
        for part, data, offsets in text_slices(batch, "text", limit):
            hashes, first = words(data, offsets, kind)
            for k in range(part.num_rows):
                plain = re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), texts[row] or ""))
                own = hashes[first[k] : first[k + 1]].tolist()
                assert len(own) == len(plain)
                assert all(seen.setdefault(h, w) == w for h, w in zip(own, plain, strict=True))
                row += 1
        assert row == len(texts)
    assert len(set(seen.values())) == len(seen)


def test_slices_of_a_sliced_batch_keep_their_texts():
    batch = pa.record_batch({"text": ["aa", "b", None, "cccc"]}).slice(1)
    parts = [bytes(data) for _, data, _ in text_slices(batch, "text", 1)]
    assert parts == [b"b", b"", b"cccc"] or b"".join(parts) == b"bcccc"
    assert np.concatenate([np.diff(o) for _, _, o in text_slices(batch, "text")]).tolist() == [1, 0, 4]
