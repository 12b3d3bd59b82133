"""Field names learned from a few pages made up for the test."""

from __future__ import annotations

from sparkcalls.plans.markers import learn_markers, read_renamed_pages

KNOWN = "html string, description string, reviews string, rating string"


def page(i, about=True, count=True):
    parts = ['"id":7', f'"title":"Stay {i}"', f'"stars.now":{i}.5', f'"stars.old":{i % 3}.5']
    parts += [f'"in short":"Flat · ★ · nice {i}"', '"in short":"second"'] if about else []
    parts += [f'"count":{i}', '"count":999'] if count else []
    return "<script>{" + ",".join(parts) + "}</script>"


def test_names_are_learned_from_known_values(spark):
    known = [(page(i), f"nice {i}", str(i), f"{i}.5") for i in range(1, 9)]
    # "title" holds a value where the description is missing, so it can't be the name.
    known += [(page(9, about=False, count=False), "Description not found", "N/A", "9.5"), (None, "x", "1", "1")]
    rows = spark.createDataFrame(known, KNOWN)
    assert learn_markers(rows) == {"description": "in short", "reviews": "count", "rating": "stars.now"}
    pages = spark.createDataFrame(
        [(1, 200, None, page(40)), (2, 200, None, page(41, about=False, count=False)), (3, 404, None, page(42)), (4, 200, None, None)],
        "listing_id long, status_code int, error string, html string",
    )
    got = {r["listing_id"]: (r["description"], r["reviews"], r["rating"]) for r in read_renamed_pages(pages, rows).collect()}
    nothing = ("Description not found", "N/A", "N/A")
    assert got == {1: ("nice 40", "40", "40.5"), 2: (*nothing[:2], "41.5"), 3: (None, None, None), 4: nothing}
    assert learn_markers(rows.limit(0)) == {}
    assert {tuple(r)[-4:-1] for r in read_renamed_pages(pages.where("listing_id < 3"), rows.limit(0)).collect()} == {nothing}
