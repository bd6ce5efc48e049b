"""Row-by-row reference implementations in pure Python, each named after the query it verifies."""
