"""Readers for raw crawl tables and builders of the clean tables."""

from follownet.sources.clean import (CrawlTables, FollowEdges, crawl_profiles, current_posts,
                                     current_profiles, edge_list, newest_per_key)
from follownet.sources.raw import (followee_list_edges, read_followee_lists, read_json_table,
                                   read_table, table_path)

__all__ = ["CrawlTables", "FollowEdges", "crawl_profiles", "current_posts", "current_profiles", "edge_list",
           "followee_list_edges", "newest_per_key", "read_followee_lists", "read_json_table",
           "read_table", "table_path"]
