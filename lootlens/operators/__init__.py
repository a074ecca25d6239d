"""DataFrame-to-DataFrame transformations that perform no I/O themselves.

Any log can be heavily skewed towards one key (the guest account). Operators therefore never apply a window to a
player's raw rows or join a raw log to a player table. Rows are first aggregated to player-days, which are
bounded by the date range, or split into blocks (see :mod:`lootlens.operators.ordered`).
"""
