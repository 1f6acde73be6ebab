import pytest
from pyspark.sql import functions as F

from forgetide.llm.tasks import annotate

TEXT_BYTES = 10_000


@pytest.mark.parametrize("own_limit, limit", [(None, 2 << 20), (3 << 20, 3 << 20)])
def test_arrow_batch_size_uses_default_limit_unless_set_in_session(
    spark, own_limit, limit
):
    session = spark.newSession()
    if own_limit:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", own_limit)
    docs = session.range(1_000, numPartitions=1).selectExpr(
        f"lpad(string(id), {TEXT_BYTES}, 'x') AS text"
    )
    batch_sizes_df = annotate(
        docs,
        lambda texts: {"batch": [len(texts)] * len(texts)},
        "batch int",
        batch_bytes=1 << 30,
    )
    assert batch_sizes_df.agg(F.max("batch")).first()[0] == pytest.approx(
        limit / TEXT_BYTES, abs=2
    )
