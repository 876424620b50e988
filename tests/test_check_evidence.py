from rosterline.operators import checks


def test_binary_packing_halves_hash_keys_without_collisions(spark):
    key = "61" * 16
    values = [
        key,
        key,
        "a" * 16,
        "k" + "a" * 16,
        "ab" * 16,
        "AB" * 16,
        key + "\n",
        "",
        None,
        None,
    ]
    df = spark.createDataFrame([(value,) for value in values], "key string")
    assert len(df.select(checks._pack_as_binary("key")).first().key) == 17
    assert (
        checks.run_suite({"log": [checks.unique("key")]}, {"log": df}).first().failures
        == 1
    )
