"""Helper of the tests: collected rows in a form that compares well."""


def rows(df, cols=None, digits=9):
    """Rows as a sorted list of tuples, doubles rounded, for order-free comparison."""
    out = []
    for r in df.collect():
        values = [r[c] for c in cols] if cols else list(r)
        out.append(tuple(round(v, digits) if isinstance(v, float) else v for v in values))
    return sorted(out, key=repr)
