"""Spark SQL expression builders for array columns."""


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` in ``body``.

    Spark does not eliminate common subexpressions inside lambdas, so it would otherwise recompute
    the value for every element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def running(array_expr: str, merge_template: str = "{} + {}") -> str:
    """Build a prefix scan over an array using an associative operation (a sum by default).

    Each pass doubles the range aggregated into each element, for O(n log n) total work. Appending
    to an accumulator array would be O(n^2).
    """
    merge_expr = merge_template.format("so_far[place - shiftleft(1, doubling)]", "own")
    scan_expr = f"""aggregate(
        sequence(0, int(log2(size(terms) + 1))), terms,
        (so_far, doubling) -> transform(
            so_far, (own, place) -> if(place < shiftleft(1, doubling), own, {merge_expr})))"""
    return let("terms", array_expr, scan_expr)
