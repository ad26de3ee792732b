"""Author keywords and name shares against plain Python, and work lengths on hand-made lines."""

from collections import Counter
from math import log

from collected import rows
from corpuslab.plans import authors, books


def plain_keywords(counts, k):
    everything = sum(n for *_, n in counts)
    own, used = Counter(), Counter()
    for author, word, n in counts:
        own[author] += n
        used[word] += n
    found = []
    for author, word, n in counts:
        m, rest = used[word] - n, everything - own[author]
        if word is None or not rest or n / own[author] <= m / rest:
            continue
        p = used[word] / everything
        ratio = n * log(n / own[author] / p) + (m * log(m / rest / p) if m else 0)
        found.append((author, word, n, n / own[author], m / rest, 2 * ratio))
    ranked = [(*f, 1 + sum(g[0] == f[0] and g[5] > f[5] + 1e-12 for g in found)) for f in found]
    return [r for r in ranked if r[-1] <= k]


def test_keywords_equal_plain_python_with_ties_and_null_words(spark):
    counts = [(1, "sea", 9), (1, "the", 50), (1, None, 7), (1, "ash", 2), (1, "elm", 2), (2, "sea", 1), (2, "the", 60), (2, "fog", 4), (3, "the", 9), (3, None, 1)]
    table = spark.createDataFrame(counts, "author_id long, word string, n long")
    for k in (1, 2, 15):
        want = sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in plain_keywords(counts, k)), key=repr)
        assert rows(authors.keywords(table, k)) == want
    # Ash and elm tie for author 1's second place, so both stay at k = 2.
    assert [r[1] for r in plain_keywords(counts, 2) if r[0] == 1] == ["sea", "ash", "elm"]


def test_a_single_author_or_no_author_has_no_keywords(spark):
    one = spark.createDataFrame([(1, "sea", 9), (1, "fog", 1)], "author_id long, word string, n long")
    assert authors.keywords(one).count() == 0
    assert authors.keywords(one.where("n > 100")).count() == 0


def test_a_name_is_spelled_with_a_capital_every_time_in_its_work(spark):
    lines = [(1, "Élodie met Rose; a rose, 42 _"), (1, "the Élodie"), (2, "Rose and Rose"), (2, None), (3, "the the")]
    table = spark.createDataFrame(lines, "work_id long, text string")
    stop = spark.createDataFrame([("the",), ("a",), ("and",)], "word string")
    # Kept words: élodie, met, rose, 42 and _ in work 1; rose in work 2; none in work 3.
    assert rows(authors.name_shares(table, stop)) == [(1, 7, 5, 1, 0.2), (2, 2, 1, 1, 1.0)]


def test_work_lengths_count_lines_without_tokens(spark):
    lines = [(1, "The sea, the sea"), (1, ""), (1, None), (1, "fog"), (2, "the"), (3, "...")]
    table = spark.createDataFrame(lines, "work_id long, text string")
    stop = spark.createDataFrame([("the",), ("the",), (None,)], "word string")
    assert rows(books.work_lengths(table, stop)) == [(1, 4, 5, 3, 2), (2, 1, 1, 0, 0), (3, 1, 0, 0, 0)]
