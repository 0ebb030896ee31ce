"""Queries for block-level and spatial incident hotspots."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.analytics import blocks, spatial
from beatbook.plans.sql_parts import (
    ARREST_RATE,
    ARRESTS,
    DISTINCT_INCIDENTS,
    TIMED_INCIDENTS,
)
from beatbook.sources.tables import read_incidents


def top_blocks_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's top 10 blocks by incident count, with each block's most frequent incident type."""
    return blocks.get_top_blocks(read_incidents(spark, data_dir))


TOP_BLOCKS_PER_DISTRICT_SQL = f"""
    WITH used AS (SELECT * FROM incidents WHERE district IS NOT NULL AND block_address IS NOT NULL),
         ranked AS (SELECT district, block_address,
                           row_number() OVER (PARTITION BY district ORDER BY count(*) DESC, block_address)::INT
                               AS rank_no,
                           count(*) AS total, {ARREST_RATE} AS arrest_rate,
                           count(*) / sum(count(*)) OVER (PARTITION BY district) AS district_share
                    FROM used GROUP BY 1, 2),
         types AS (SELECT district, block_address, primary_type AS top_type
                   FROM used WHERE primary_type IS NOT NULL GROUP BY 1, 2, 3
                   QUALIFY row_number() OVER (PARTITION BY district, block_address
                                              ORDER BY count(*) DESC, primary_type) = 1)
    SELECT * FROM ranked LEFT JOIN types USING (district, block_address) WHERE rank_no <= 10"""


def hot_block_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hotspot persistence as the share of each year's incidents on the previous year's top 50 blocks."""
    return blocks.compute_watch_list_hit_rates(read_incidents(spark, data_dir))


HOT_BLOCK_PERSISTENCE_SQL = """
    WITH blocks AS (SELECT incident_year, block_address, count(*) AS n,
                           row_number() OVER (PARTITION BY incident_year ORDER BY count(*) DESC, block_address) <= 50
                               AS listed
                    FROM incidents WHERE incident_year IS NOT NULL AND block_address IS NOT NULL GROUP BY 1, 2)
    SELECT this.incident_year, sum(this.n)::BIGINT AS total,
           sum(if(earlier.listed, this.n, 0)) / total AS hit_share,
           sum(if(this.listed, this.n, 0)) / total AS best_share,
           count(*) FILTER (WHERE this.listed AND earlier.listed) AS blocks_kept
    FROM blocks this LEFT JOIN blocks earlier
      ON earlier.block_address = this.block_address AND earlier.incident_year = this.incident_year::BIGINT - 1
    WHERE this.incident_year::BIGINT - 1 IN (SELECT incident_year FROM blocks) GROUP BY 1"""


def block_repeat_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each incident, count the incidents and arrests on the same block in the preceding 30 days."""
    return blocks.compute_repeat_history(read_incidents(spark, data_dir))


BLOCK_REPEAT_HISTORY_SQL = f"""
    SELECT incident_id, count(*) OVER recent AS prior_incidents, {ARRESTS} OVER recent AS prior_arrests,
           at_second - max(at_second) OVER ever AS seconds_since_previous
    FROM (SELECT DISTINCT incident_id, block_address, arrest, epoch(occurred_at)::BIGINT AS at_second
          FROM {TIMED_INCIDENTS} WHERE occurred_at IS NOT NULL AND block_address IS NOT NULL)
    WINDOW recent AS (PARTITION BY block_address ORDER BY at_second
                      RANGE BETWEEN 30 * 86400 PRECEDING AND 1 PRECEDING),
           ever AS (PARTITION BY block_address ORDER BY at_second
                    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of 250-metre grid cells with above-average incident counts."""
    return spatial.find_hotspots(read_incidents(spark, data_dir))


HOTSPOT_REGIONS_SQL = f"""
    WITH RECURSIVE
         cells AS (SELECT x_coordinate // 250 AS x, y_coordinate // 250 AS y, count(*) AS n, {ARRESTS} AS arrested
                   FROM {DISTINCT_INCIDENTS} WHERE x_coordinate > 0 AND y_coordinate > 0 GROUP BY 1, 2),
         hot AS (SELECT * FROM cells WHERE n > (SELECT avg(n) FROM cells)),
         around AS (SELECT x, y, x + step // 3 - 1 AS next_x, y + step % 3 - 1 AS next_y
                    FROM (SELECT x, y, unnest(range(9))::INT AS step FROM hot)),
         touching AS (SELECT around.* FROM around JOIN hot ON hot.x = next_x AND hot.y = next_y),
         reach AS (SELECT x AS from_x, y AS from_y, x, y FROM touching
                   GROUP BY x, y HAVING min([next_x, next_y]) = [x, y]
                   UNION
                   SELECT from_x, from_y, next_x, next_y FROM reach JOIN touching USING (x, y))
    SELECT corner[1] AS cell_x, corner[2] AS cell_y, count(*) AS n_cells,
           sum(n)::BIGINT AS total, sum(arrested)::BIGINT AS arrests
    FROM (SELECT x, y, min([from_x, from_y]) AS corner FROM reach GROUP BY x, y) JOIN hot USING (x, y)
    GROUP BY corner"""


def cluster_incident_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster incident locations with 10 k-means iterations, initialized from the district centroids."""
    return spatial.cluster_incident_locations(read_incidents(spark, data_dir))
