"""The city stream's state holds many orders at once and takes back what newer lines replace."""

from __future__ import annotations

import pandas as pd

from cancelscope.streaming.city_rates import latest_version_deltas


class _State:
    exists = False
    value = None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.exists, self.value = True, value


def _lines(*rows):
    return pd.DataFrame(rows, columns=["order_id", "ts", "source_row", "city", "label"])


def test_one_call_replaces_the_versions_of_many_orders():
    step, state = latest_version_deltas(), _State()

    def changes(*chunks):
        (out,) = step((0,), iter(chunks), state)
        return {(r.city, r.d_orders, r.d_cancelled) for r in out.itertuples()}

    assert changes(_lines(("a", 1, 1, "X", 1), ("b", 1, 2, "X", 0)), _lines(("c", 1, 3, None, 1), ("b", 2, 4, "Y", 1))) == {
        ("X", 1, 1), (None, 1, 1), ("Y", 1, 1),
    }
    # an older line and a copy change nothing
    assert changes(_lines(("b", 1, 2, "X", 0), ("a", 1, 1, "X", 1))) == set()
    assert changes(_lines(("a", 5, 9, "Y", 0), ("c", 5, 8, "Y", 0))) == {("X", -1, -1), (None, -1, -1), ("Y", 2, 0)}
