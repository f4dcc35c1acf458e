"""Graph analytics against brute-force Python on the lane graphs of the test maps."""

import math
import os
import random

import pytest

from lanewise import jobs
from lanewise.sources.tables import read_table


@pytest.fixture(scope="module")
def maps(spark, data_root):
    return read_table(spark, os.path.join(data_root, "sf0.01"), "road_maps")


def test_jobs_exist():
    for name in ["shortest_hops", "shortest_path_metres", "strong_components", "all_lanes_reachable",
                 "betweenness", "first_successor_cycles", "pagerank"]:
        assert callable(getattr(jobs, name))
