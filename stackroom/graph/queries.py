"""Graph queries over the current reviews in an archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stackroom.entities import REVIEWS
from stackroom.graph.communities import find_communities
from stackroom.graph.components import components
from stackroom.graph.hops import compute_hop_distances, most_read_book
from stackroom.graph.pagerank import pagerank
from stackroom.scratch import Workspace, materialize
from stackroom.sources.archive import Archive
