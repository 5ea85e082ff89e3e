"""Resumable job that computes the one-way followers report from typed tables."""

from pyspark.sql import DataFrame

from kithwork.files.folders import exists
from kithwork.files.parquet import write_table
from kithwork.files.stages import Stages
from kithwork.operators import reciprocity


class OneWayFollowersJob:
    """Three-stage job checkpointed under ``folder``.

    Each stage first runs any incomplete upstream stages. The checkpoint directory is bound to its
    original inputs, so resuming requires the same files, read the same way.
    """

    def __init__(self, follows: DataFrame, profiles: DataFrame, folder: str) -> None:
        self.follows = follows
        self.profiles = profiles
        self.folder = folder
        self.stages = Stages(follows.sparkSession, f"{folder}/stages")
        self.stages.bind_to(follows, profiles)

    def same_region_follows(self) -> DataFrame:
        """Stage 1: return the distinct follows between users in the same region."""
        return self.stages.table(
            "same_region_follows",
            lambda: reciprocity.same_region_edges(self.follows, self.profiles),
        )

    def one_way_follows(self) -> DataFrame:
        """Stage 2: return the same-region follows that are not reciprocated."""
        return self.stages.table(
            "one_way_follows",
            lambda: reciprocity.unreturned(self.same_region_follows()),
        )

    def result(self) -> DataFrame:
        """Stage 3: count one-way follows per follower and write ``<folder>/result`` atomically."""
        spark = self.follows.sparkSession
        path = f"{self.folder}/result"
        if exists(spark, f"{path}/_SUCCESS"):
            return spark.read.parquet(path)
        return write_table(
            reciprocity.count_one_way_per_follower(
                self.one_way_follows(), self.profiles
            ),
            path,
        )
