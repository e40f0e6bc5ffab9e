"""Request peaks and transitions across the borders of time slots, on made-up log lines."""

from rowsmith.operators.visitors import page_transitions, peak_rates, retention


def lines(spark, requests):
    rows = [(log, f'{ip} - - [{day:02}/Mar/2026:{time} +0000] "GET {path} HTTP/1.1" 200 5') for log, ip, day, time, path in requests]
    return spark.createDataFrame(rows, "log_file string, value string")


def test_peaks_and_transitions_cross_slots_and_ignore_retries(spark):
    found = lines(spark, [
        ("a", "10.0.0.1", 2, "05:59:30", "/x?q=1"), ("a", "10.0.0.1", 2, "05:59:30", "/x?q=1"),
        ("a", "10.0.0.1", 2, "06:00:00", "/y"), ("b", "10.0.0.1", 2, "06:00:29", "/x"),
        ("a", "10.0.0.1", 2, "06:00:30", "/y"), ("a", "10.0.0.1", 2, "06:30:30", "/z"),
        ("a", "10.0.0.1", 2, "07:00:31", "/x"), ("a", "10.0.0.2", 4, "00:00:00", "/x"),
    ])
    peaks = {r.ip: (r.peak_requests, r.peak_start.strftime("%H:%M:%S")) for r in peak_rates(found).collect()}
    assert peaks == {"10.0.0.1": (3, "05:59:30"), "10.0.0.2": (1, "00:00:00")}
    pairs = {(r.from_page, r.to_page): (r.transitions, r.share) for r in page_transitions(found).collect()}
    assert pairs == {("/x", "/y"): (2, 1.0), ("/y", "/x"): (1, 0.5), ("/y", "/z"): (1, 0.5)}
    days = {(r.first_day.day, r.days_later): (r.clients, r.share) for r in retention(found).collect()}
    assert days == {(2, 0): (1, 1.0), (2, 1): (0, 0.0), (2, 2): (0, 0.0), (4, 0): (1, 1.0)}


def test_transitions_with_copies_and_lines_that_are_no_requests(spark):
    found = lines(spark, [
        ("a", "10.0.0.1", 2, "06:10:00", "/b"), ("a", "10.0.0.1", 2, "06:10:00", "/a"),
        ("a", "10.0.0.1", 2, "06:10:00", "/b"), ("a", "10.0.0.1", 2, "06:10:00", "/b?q=1"),
        ("b", "10.0.0.1", 2, "06:10:00", "/a"), ("b", "10.0.0.1", 2, "06:10:00", "/a"),
    ])
    # made-up lines that hold no request
    odd = spark.createDataFrame([("a", None), (None, None), ("a", ""), ("a", "10.0.0.1 - - no request")], found.schema)
    pairs = {(r.from_page, r.to_page): r.transitions for r in page_transitions(found.union(odd)).collect()}
    assert pairs == {("/a", "/a"): 1, ("/a", "/b"): 1, ("/b", "/b"): 1}


def test_transitions_shuffle_requests_once(spark):
    plan = page_transitions(lines(spark, [("a", "10.0.0.1", 2, "06:10:00", "/b")]))._jdf.queryExecution().executedPlan().toString()
    # requests by client and slot, then only pairs of pages and their sums
    assert plan.count("Exchange hashpartitioning") == 3


def test_peaks_with_copies_and_lines_without_text(spark):
    requests = [("a", "10.0.0.1", 2, f"06:59:{second}", f"/{n}") for second in (10, 40) for n in range(3)]
    requests += [("b", "10.0.0.1", 2, "07:00:09", "/0"), ("a", "10.0.0.1", 2, "07:00:39", "/0"), ("a", "10.0.0.1", 2, "07:00:40", "/0")]
    nothing = spark.createDataFrame([("a", None), ("a", None), ("b", None)], "log_file string, value string")
    peaks = {r.ip: (r.peak_requests, r.peak_start) for r in peak_rates(lines(spark, requests * 2).union(nothing)).collect()}
    assert peaks.pop(None) == (2, None)
    assert {ip: (n, start.strftime("%H:%M:%S")) for ip, (n, start) in peaks.items()} == {"10.0.0.1": (7, "06:59:10")}


def test_peaks_shuffle_requests_once(spark):
    plan = peak_rates(lines(spark, [("a", "10.0.0.1", 2, "06:10:00", "/b")]))._jdf.queryExecution().executedPlan().toString()
    # requests by client and slot, then only the best of each slot
    assert plan.count("Exchange hashpartitioning") == 2


def test_no_lines_give_no_rows(spark):
    none = spark.createDataFrame([], "log_file string, value string")
    for report in (peak_rates, page_transitions, retention):
        assert report(none).collect() == []
