"""What counts as one JSON object in the message log."""

import json

from chorus.schemas import STATUS_MESSAGES_DDL
from chorus.sources.messages import decode_statuses

STATUS = json.dumps({"id": 1, "lang": "en", "created_at": "Sun Feb 01 00:00:58 +0000 2026"})
# Values made up to be damaged in different ways.
VALUES = {
    STATUS: True, f" {STATUS}\n": True, "{}": True, '{"id": "x"}': True,
    f"{STATUS}]x": False, f"{STATUS}{STATUS}": False, f'{STATUS},"a":1': False, f'{STATUS},"value":1}}': False,
    f"{STATUS} x": False, f"{STATUS}}}": False, STATUS[:-1]: False, f"[{STATUS}]": False, "5": False, "": False,
    "{'id': 1}": False, None: False,
}


def test_only_a_lone_object_is_valid(spark):
    rows = [(0, i, None, value) for i, value in enumerate(VALUES)]
    found = decode_statuses(spark.createDataFrame(rows, STATUS_MESSAGES_DDL)).collect()
    assert {r.msg_offset: r.valid_json for r in found} == dict(enumerate(VALUES.values()))
    assert sorted(r.msg_offset for r in found if r.is_status) == [0, 1]
