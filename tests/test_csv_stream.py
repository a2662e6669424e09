"""A stream of CSV files binds columns by header, as the batch reader does."""

from hirescope.streaming import feed_stream


def test_columns_in_another_order(spark, tmp_path):
    landing = tmp_path / "landing"
    (landing / "later").mkdir(parents=True)
    # Made-up postings.
    (landing / "a.csv").write_text("job_id,adref,title\n1,x,cook\n")
    (landing / "later" / "b.csv").write_text("title,job_id,adref\nbaker,2,y\nwaiter,3,z\n")
    store = str(tmp_path / "store")
    feed_stream.run_clean_stream(spark, str(landing), store, str(tmp_path / "checkpoint"), fmt="csv")
    rows = feed_stream.cleaned_postings(spark, store).select("job_id", "title", "feed_file", "feed_line").collect()
    assert sorted((r.job_id, r.title.lower(), r.feed_file, r.feed_line) for r in rows) == [
        ("1", "cook", "a.csv", 2), ("2", "baker", "b.csv", 2), ("3", "waiter", "b.csv", 3)]
