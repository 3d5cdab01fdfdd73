"""Test how tasks split batches of texts into chunks."""

import pyarrow as pa

from presslake.features.tokens import iter_text_chunks


def test_chunking_limits_size_without_splitting_texts():
    texts = [b"a" * 100_000] * 150 + [b"b" * 5_000_000, b"", b"c"]
    chunks = list(iter_text_chunks(iter([pa.record_batch({"text_bytes": texts})])))
    assert all(len(chunk) == 1 or chunk.nbytes <= 4 * 1024**2 for chunk in chunks)
    assert pa.concat_arrays(chunks).to_pylist() == texts
