"""Where jobs put their shared work files (the storage paths are made up for the test)."""

from factorlake.session import checkpoint_dir, work_root


class FakeContext:
    def __init__(self, current=None, conf=None):
        self.current = current
        self.conf = conf or {}
        self.set_to = None

    def getCheckpointDir(self):
        return self.set_to or self.current

    def setCheckpointDir(self, path):
        self.set_to = path

    def getConf(self):
        return self

    def get(self, key, default=None):
        return self.conf.get(key, default)


class FakeConf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class FakeSession:
    def __init__(self, context, values):
        self.sparkContext = context
        self.conf = FakeConf(values)


def test_uses_the_configured_checkpoint_folder():
    s = FakeSession(FakeContext(current="hdfs://nn/ck"), {"spark.sql.warehouse.dir": "hdfs://nn/wh"})
    assert checkpoint_dir(s) == "hdfs://nn/ck"
    assert work_root(s) == "hdfs://nn/ck/factorlake"


def test_reads_the_setting_before_the_warehouse():
    ctx = FakeContext()
    s = FakeSession(ctx, {"spark.checkpoint.dir": "s3a://bucket/ck", "spark.sql.warehouse.dir": "s3a://bucket/wh"})
    assert checkpoint_dir(s) == "s3a://bucket/ck"
    assert ctx.set_to == "s3a://bucket/ck"


def test_falls_back_to_the_warehouse_only_when_unset():
    ctx = FakeContext()
    s = FakeSession(ctx, {"spark.sql.warehouse.dir": "hdfs://nn/wh/"})
    assert checkpoint_dir(s) == "hdfs://nn/wh/_checkpoints"
