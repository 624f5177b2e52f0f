"""Reference implementations of the feed queries, computed row by row in plain Python.

Each public function in these modules is named after a query, takes a ``Dataset`` and yields the expected rows.
"""
