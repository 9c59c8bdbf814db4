"""Hand-worked answers on the small catalogue of conftest.py."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from graphweave.operators import links, nodes, quality, tags, tracks
from graphweave.operators.annotations import concat_annotations
from graphweave.plans import analytics, match, music, paths
from graphweave.plans.maintenance import detach_delete


@pytest.fixture(scope="module")
def g(small_catalog):
    return music.music_graph(small_catalog)


def _pop(cat):
    return tags.popular_tags(cat.artist, cat.artist_tag, cat.tag)


def test_member_links_keeps_repeats_and_drops_unknown(small_catalog):
    rows = links.member_links(small_catalog.artist, small_catalog.l_artist_artist).collect()
    assert len(rows) == 9
    assert Counter((r.member_id, r.group_id) for r in rows)[(1, 10)] == 3
    assert all(r.member_id != 99 for r in rows)


def test_popular_tags_threshold_is_strict(small_catalog):
    rows = _pop(small_catalog).collect()
    assert len(rows) == 12
    assert all(r.tag_id != 103 for r in rows)


def test_popular_tags_order_puts_null_votes_first(spark, small_catalog):
    cat = small_catalog.replace(
        artist_tag=small_catalog.artist_tag.unionByName(
            spark.createDataFrame([(1, 100, None)], small_catalog.artist_tag.schema))
    )
    first = tags.order_popular_tags(_pop(cat)).first()
    assert (first["artist_id"], first["count"]) == (1, None)


def test_top_tag_breaks_ties_by_popularity_then_id(small_catalog):
    got = {r.artist_id: r.tag_id for r in tags.top_tag(_pop(small_catalog)).collect()}
    assert got == {1: 101, 2: 101, 3: 101, 6: 100, 10: 100, 11: 101, 12: 102}


def test_top_tag_compat_keeps_ties_duplicates_and_leaks(small_catalog):
    got = Counter((r.artist_id, r.tag_id) for r in tags.top_tag_compat(_pop(small_catalog)).collect())
    want = Counter({(1, 101): 1, (2, 101): 1, (3, 101): 2, (6, 100): 1, (10, 100): 1, (11, 101): 1,
                    (12, 102): 1, (2, 102): 1, (6, 101): 1})
    assert got == want


def test_tied_top_tags(small_catalog):
    rows = tags.tied_top_tags(_pop(small_catalog)).collect()
    assert [(r.artist_id, r.tag_ids) for r in rows] == [(2, [101, 102])]


def test_concat_annotations_null_when_no_text(small_catalog):
    cat = small_catalog
    got = {r.artist_id: r.annotations
           for r in concat_annotations(cat.artist, cat.artist_annotation, cat.annotation).collect()}
    assert got[1] == "x,y" and got[2] is None and got[3] == "x" and got[10] == "y" and got[4] is None


def test_artist_nodes(small_catalog):
    got = {r.iddb: r.annotations for r in nodes.artist_nodes(small_catalog).collect()}
    assert got == {1: "x,y", 2: None, 3: "x", 5: None, 6: None}


def test_artist_nodes_compat_repeats(small_catalog):
    rows = nodes.artist_nodes(small_catalog, compat=True).collect()
    assert len(rows) == 7
    assert Counter(r.iddb for r in rows) == Counter({1: 1, 2: 2, 3: 1, 5: 1, 6: 2})
    assert [r.annotations for r in rows if r.iddb == 3] == ["x,x"]


def test_band_nodes_need_an_inbound_link(small_catalog):
    rows = nodes.band_nodes(small_catalog).collect()
    assert sorted(r.iddb for r in rows) == [10, 11, 12]
    assert [r.annotations for r in rows if r.iddb == 10] == ["y"]


def test_band_nodes_compat_repeat_notes_per_link(small_catalog):
    rows = nodes.band_nodes(small_catalog, compat=True).collect()
    assert [r.annotations for r in rows if r.iddb == 10] == ["y,y,y,y,y"]


def test_release_nodes_and_compat_names(small_catalog):
    r = nodes.release_nodes(small_catalog).collect()
    assert [(x.iddb, x.barcode, x.status, x.language) for x in r] == [(1, "0012", "Official", "English")]
    c = nodes.release_nodes(small_catalog, compat=True).collect()[0]
    assert (c.type, c.year, c.style, c.annotations) == ("0012", "Official", "English", None)


def test_membership_edges_parallel_and_resolved(small_catalog):
    assert music.membership_candidates(small_catalog).count() == 8
    got = Counter((r.src, r.dst) for r in music.membership_edges(small_catalog).collect())
    assert got == Counter({("Artist:1", "Band:10"): 2, ("Artist:2", "Band:10"): 1,
                           ("Artist:2", "Band:11"): 1, ("Artist:3", "Band:12"): 1})


def test_collaboration_edges(small_catalog):
    assert music.collaboration_candidates(small_catalog).count() == 4
    a = [(r.src, r.dst, r.refcount) for r in music.artist_collaboration_edges(small_catalog).collect()]
    b = [(r.src, r.dst) for r in music.band_collaboration_edges(small_catalog).collect()]
    assert a == [("Artist:3", "Release:1", 7)] and b == [("Band:11", "Release:1")]


def test_unresolved_counts_each_definition(small_catalog):
    rows = music.unresolved_edges(small_catalog).collect()
    per = Counter(r.definition for r in rows)
    assert per == Counter({"PartOf:Artist->Band": 3, "CollaborateTo:Artist->Release": 3,
                           "CollaborateTo:Band->Release": 3})


def test_graph_shapes(small_catalog, g):
    assert g.vertices().count() == 9 and g.edges().count() == 7
    b = music.band_graph(small_catalog)
    assert b.vertices().count() == 9 and b.edges().count() == 6
    assert b.edges_between("Artist", "Release").count() == 0
    ids = {r.id for r in g.vertices().collect()}
    assert {"Artist:1", "Release:1"} <= ids


def test_detach_delete_removes_incident_edges(g):
    after, gone = detach_delete(g, 1)
    assert [r.id for r in gone.collect()] == ["Artist:1"]
    assert after.vertices().count() == 8
    assert after.edges().filter((F.col("src") == "Artist:1") | (F.col("dst") == "Artist:1")).count() == 0
    assert after.edges().count() == 5


def test_track_counts(spark):
    feed = spark.createDataFrame(
        [("t1", 1, None), ("t1", 1, None), ("t2", 2, None), (None, 2, None)],
        "track_id string, artist bigint, added_at timestamp",
    )
    assert tracks.count_rows(feed).first().rows == 4
    assert tracks.count_distinct_tracks(feed).first().tracks == 2


def test_node_searches(g):
    assert sorted(r.iddb for r in match.find_nodes(g, "Artist", name="Ada").collect()) == [1, 5]
    assert [r.iddb for r in match.search_nodes(g, "Band", "style", "metal").collect()] == [10]
    rng = match.nodes_in_range(g, "Artist", "begin_date_year", 1980, 1990)
    assert sorted((r.name, r.begin_date_year) for r in rng.collect()) == [("Ada", 1980), ("Bo", 1989)]
    assert match.find_nodes(g, "Group", name="Förge").count() == 0


def test_expand_in_one_row_per_edge(g):
    m = match.match_edges(g, "Artist", "Band", dst_where=F.col("name") == "Förge")
    assert m.count() == 3
    assert match.match_edges(g, "Artist", "Group").count() == 0


def test_shortest_path_bound_is_inclusive(spark, g):
    src = match.find_nodes(g, "Artist", name="Ada").select("id")
    dst = match.find_nodes(g, "Band", name="Hum").select("id")
    rows = paths.shortest_paths(g, src, dst, 6).collect()
    assert [(r.source, r.hops, r.nodes) for r in rows] == [
        ("Artist:1", 6, ["Artist:1", "Band:10", "Artist:2", "Band:11", "Release:1", "Artist:3", "Band:12"])
    ]
    assert rows[0].edge_types == ["PartOf", "PartOf", "PartOf", "CollaborateTo", "CollaborateTo", "PartOf"]
    assert paths.shortest_paths(g, src, dst, 5).count() == 0


def test_detach_delete_with_predicate(g):
    after, gone = detach_delete(g, 100000, where=F.col("id") == "Band:10")
    assert gone.count() == 1
    assert after.vertices().count() == 8 and after.edges().count() == 4


def test_first_artists_are_whole_nodes(small_catalog, g):
    got = nodes.first_artists(small_catalog, 3).collect()
    assert [r.iddb for r in got] == [1, 2, 3]
    assert got == match.scan_nodes(g, "Artist", 3).collect()


def test_node_degrees_and_isolated_nodes(g):
    got = {r.id: (r.in_degree, r.out_degree, r.degree) for r in analytics.node_degrees(g).collect()}
    assert got == {
        "Artist:1": (0, 2, 2), "Artist:2": (0, 2, 2), "Artist:3": (0, 2, 2), "Artist:5": (0, 0, 0),
        "Artist:6": (0, 0, 0), "Band:10": (3, 0, 3), "Band:11": (1, 1, 2), "Band:12": (1, 0, 1),
        "Release:1": (2, 0, 2),
    }
    assert sorted(r.id for r in analytics.isolated_nodes(g).collect()) == ["Artist:5", "Artist:6"]


def test_validate_catalogue_counts_failing_rows(small_catalog):
    got = {(r.table_name, r.check_name): r["count"] for r in quality.validate_catalogue(small_catalog).collect()}
    assert got == {("l_artist_artist", "duplicate_row"): 1, ("l_artist_artist", "dangling_ref"): 1}


def test_release_drop_report(small_catalog):
    got = {r.reason: r.releases for r in quality.release_drop_report(small_catalog).collect()}
    assert got == {"kept": 1, "single_credit": 1, "null_status": 1}


def test_credit_count_mismatch(spark, small_catalog):
    assert quality.credit_count_mismatch(small_catalog).count() == 0
    names = small_catalog.artist_credit_name
    extra = spark.createDataFrame([(51, 1, 1, "Ada", "")], names.schema)  # the same performer again
    rows = quality.credit_count_mismatch(small_catalog.replace(artist_credit_name=names.unionAll(extra))).collect()
    assert [tuple(r) for r in rows] == [(51, 1, 2, 1, True)]


def test_repeated_and_unusable_links(small_catalog):
    repeated = links.duplicate_link_report(small_catalog.l_artist_artist).collect()
    assert [(r.entity0, r.entity1, r.entity1_credit, r.copies) for r in repeated] == [(1, 10, "", 2)]
    reasons = Counter(r.reason for r in links.classify_links(small_catalog.l_artist_artist, small_catalog.artist).collect())
    assert reasons == Counter({None: 8, "duplicate": 1, "unknown_member": 1})


def test_style_tag_variants(spark):
    names = ["Heavy  Metal", "heavy metal", "\uff28eavy metal ", "folk", "Folk-Rock"]
    tag = spark.createDataFrame([(i, name, 1) for i, name in enumerate(names)], "id bigint, name string, ref_count bigint")
    rows = tags.style_tag_variants(tag).collect()
    assert [(r.form, r.tags, r.names) for r in rows] == [("heavy metal", 3, sorted(names[:3]))]
