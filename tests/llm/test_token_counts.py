import random

import numpy as np
import pytest

from tripleframe.llm.token_counts import Layout, document_lengths


def slow_lengths(ids, end_id):
    found, start = [], 0
    for place, token in enumerate(ids):
        if token == end_id:
            found.append((len(found), start, place - start + 1, True))
            start = place + 1
    return found + ([(len(found), start, len(ids) - start, False)] if start < len(ids) else [])


@pytest.mark.parametrize("block_tokens", [1, 3, 64, 1 << 22])
@pytest.mark.parametrize("width", [2, 4])
def test_documents_equal_a_plain_walk(spark, tmp_path, block_tokens, width):
    rng = random.Random(block_tokens)
    files = {
        "part-0": [rng.choice([2, 2, 5, 512, 65000]) for _ in range(150)],
        "part-1": [7] * 100,
        "part-2": [2],
        "part-3": [],
        "part-4": [512, 0, 2, 2, 9, 9, 2],
        "_other": [2, 2],
    }
    for name, ids in files.items():
        np.array(ids, f"<u{width}").tofile(tmp_path / name)
    with (tmp_path / "part-4").open("ab") as file:
        file.write(b"\x02")  # half a token
    rows = document_lengths(spark, f"file://{tmp_path}", Layout(width, 2), block_tokens).collect()
    got = {name: sorted((r.doc_no, r.start, r.n_tokens, r.ended) for r in rows if r.path.endswith(name)) for name in files}
    assert got == {name: slow_lengths(ids, 2) if name != "_other" else [] for name, ids in files.items()}
