"""Message decoding: what counts as one JSON object. The values are made up for the test."""

import pytest

from newsprism.sources.messages import decode_articles

VALUES = [
    ('{"id":"a"}', True, "a"), (' {"id":"a"} \n', True, "a"), ("{}", True, None), ('{"other":1}', True, None),
    ('{"tags":5}', True, None), ('{"tags":5,"id":"q"}', True, "q"), ('{"id":"a"} x', False, None), ('{"id":"a"}{"id":"b"}', False, None),
    ('{"id":"a"},{"id":"b"}', False, None), ("5", False, None), ('[{"id":"a"}]', False, None), ('{"id":', False, None),
    ('{"id":"a"}]x', False, None), ('{"id":"a"}}x', False, None), ('{"id":"a"}]', False, None), ('{"id":"a"}}', False, None),
    ('{"id":"a"}}]', False, None), ('{"id":"a"}]}', False, None), ('{"id":"]}","x":[{}]}', True, "]}"), ("", False, None), (" ", False, None), (None, False, None), ("null", False, None),
]


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [(k, v.encode() if v is not None else None) for k, (v, _, _) in enumerate(VALUES)]
    found = decode_articles(spark.createDataFrame(rows, "offset int, value binary"), keep=("offset",)).collect()
    return {r.offset: (r.parse_ok, r.id) for r in found}


@pytest.mark.parametrize("k", range(len(VALUES)))
def test_one_json_object(decoded, k):
    assert decoded[k] == VALUES[k][1:]
