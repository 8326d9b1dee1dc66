"""Rings of linked accounts match a plain search over all rows."""

from __future__ import annotations

import os

import pytest

from riskloom.plans import context, inputs
from table_dirs import data_dirs


@pytest.mark.parametrize("base_dir", data_dirs(), ids=lambda d: os.path.basename(d))
def test_rings_match_plain_search(spark, base_dir):
    rows = [r for table in (inputs.operations, inputs.transactions)
            for r in table(spark, base_dir).select("uid", *context.DEVICE_CODES).collect()]
    root = {r.uid: r.uid for r in rows}

    def find(uid):
        while root[uid] != uid:
            uid = root[uid]
        return uid

    owner = {}
    for r in rows:
        for kind in context.DEVICE_CODES:
            if (r[kind] or "").strip(" "):
                a, b = find(r.uid), find(owner.setdefault((kind, r[kind]), r.uid))
                root[max(a, b)] = min(a, b)
    tags = {r.uid: r.tag for r in inputs.tags(spark, base_dir).collect()}
    members = {}
    for uid in root:
        members.setdefault(find(uid), []).append(uid)
    expected = {(uid, ring, len(uids), sum(u in tags for u in uids), sum(tags.get(u) == 1 for u in uids))
                for ring, uids in members.items() for uid in uids}
    found = [tuple(r) for r in context.linked_account_rings(spark, base_dir).collect()]
    assert len(found) == len(expected) and set(found) == expected
