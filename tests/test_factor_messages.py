"""Tests for serializing the factor vectors sent between blocks. Spark is not required."""

import numpy as np
import pyarrow as pa

from reelmine.kernels import circles, least_squares


def test_vectors_are_compressed_losslessly():
    vectors = np.random.default_rng(3).normal(size=(2_000, 5))
    vectors[0] = np.nan, -np.inf, -0.0, 5e-324, 1e308
    payloads = least_squares._split_and_encode(vectors, np.array([0, 1, 900]))
    assert sum(map(len, payloads)) < 0.93 * vectors.nbytes
    decoded = least_squares._decode_matrix(
        pa.chunked_array([payloads]), [0, 1, 2, 3], 5
    )
    assert decoded.tobytes() == vectors.tobytes()


def test_ids_and_block_assignments_are_compressed_losslessly():
    assignments = np.random.default_rng(4).integers([1 << 20, 64], size=(2_000, 2))
    assignments[0] = -(2**63), -1
    payloads = [
        circles._encode_rows(chunk) for chunk in np.split(assignments, [0, 1, 900])
    ]
    assert sum(map(len, payloads)) < 0.4 * assignments.nbytes
    messages = pa.table({"source": [3, 2, 1, 0], "factors": payloads[::-1]})
    assert (
        circles._decode_messages(messages, "factors").tobytes() == assignments.tobytes()
    )
