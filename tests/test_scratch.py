from rosterline.session import create_scratch_folder, scratch_scope
from rosterline.sources.folders import Folder


def test_scratch_scope_removes_only_folders_created_inside_it(spark):
    before = create_scratch_folder(spark)
    with scratch_scope():
        inside = create_scratch_folder(spark)
        spark.range(3).write.parquet(f"{inside}/rows")
    after = create_scratch_folder(spark)
    assert [Folder(spark, path).exists() for path in (before, inside, after)] == [
        True,
        False,
        True,
    ]
