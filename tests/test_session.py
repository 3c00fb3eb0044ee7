from freshlake.session import DECODED_ROWS, read_input
from freshlake.streaming.ingest import landed_stream
from helpers import bike, bike_envelopes

KEY = "spark.sql.parquet.columnarReaderBatchSize"


def test_few_polls_are_decoded_together(spark, workdir):
    """A poll holds thousands of entities, so a batch of thousands of polls would not fit in memory."""
    bike_envelopes(spark, [(10, 100, [bike("b1")], "a.json")]).write.parquet(f"{workdir}/polls.parquet")
    before = spark.conf.get(KEY)
    try:
        for set_to, kept in ((4096, DECODED_ROWS), (4, 4)):
            spark.conf.set(KEY, set_to)
            rows = read_input(spark, workdir, "polls")
            assert int(spark.conf.get(KEY)) == kept and rows.count() == 1
            spark.conf.set(KEY, set_to)
            landed_stream(spark, f"{workdir}/polls.parquet", rows.schema)
            assert int(spark.conf.get(KEY)) == kept
    finally:
        spark.conf.set(KEY, before)
