"""Range predicates of the parallel database read cover every value once."""

from tablesync.sources.jdbc import range_predicates


def covering(preds, value):
    hits = 0
    for p in preds:
        env = {"document_id": value}
        expr = (p.replace("document_id", "v").replace("IS NULL", "is None").replace("IS NOT NULL", "is not None")
                .replace("AND", "and"))
        if value is None:
            hits += expr == "v is None"
        elif "None" not in expr:
            hits += eval(expr, {}, {"v": env["document_id"]})
        elif expr == "v is not None":
            hits += 1
    return hits


def test_every_value_in_exactly_one_range():
    preds = range_predicates("document_id", 100, 1000, 7)
    for v in [None, -5, 0, 100, 101, 228, 999, 1000, 10**12]:
        assert covering(preds, v) == 1, v


def test_single_piece():
    preds = range_predicates("document_id", 0, 10, 1)
    assert preds == ["document_id IS NOT NULL", "document_id IS NULL"]
