"""Spatial queries based on municipality adjacency and mergers."""

from pyspark.sql import DataFrame, SparkSession

from casetide.models import scan
from casetide.operators import geography
from casetide.plans import sql
from casetide.sources.tables import case_reports, municipalities, municipality_borders

GEOGRAPHY_CTES = f"""{sql.WEEKLY_INCIDENCE_CTES}, borders AS (
    SELECT * FROM (
        SELECT municipality_code, neighbour_code FROM municipality_borders
        UNION SELECT neighbour_code, municipality_code FROM municipality_borders
    ) WHERE municipality_code <> neighbour_code
), hotspots AS (SELECT * FROM weekly WHERE cases * 100000 >= 250 * population)"""


def _read_geography_tables(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    readers = (case_reports, municipalities, municipality_borders)
    return [read(spark, tables_dir) for read in readers]


def neighbourhood_incidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smooth weekly incidence for maps by pooling each municipality with its neighbours."""
    return geography.compute_neighbourhood_incidence(
        *_read_geography_tables(spark, tables_dir)
    )


NEIGHBOURHOOD_INCIDENCE_SQL = f"""
WITH {GEOGRAPHY_CTES}, around AS (
    SELECT b.municipality_code, week_start, count(*) AS n, sum(cases) AS cases,
           sum(population) AS population
    FROM borders b JOIN weekly w ON w.municipality_code = b.neighbour_code GROUP BY ALL
)
SELECT municipality_code, week_start, w.cases * 100000 / w.population AS cases_per_100k,
       coalesce(n, 0) AS n_neighbours,
       (w.cases + coalesce(a.cases, 0)) * 100000 / (w.population + coalesce(a.population, 0))
           AS pooled_per_100k
FROM weekly w LEFT JOIN around a USING (municipality_code, week_start)
"""


def spatial_autocorrelation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute weekly Moran's I of log incidence, to inform how localised interventions should be."""
    return geography.compute_spatial_autocorrelation(
        *_read_geography_tables(spark, tables_dir)
    )


SPATIAL_AUTOCORRELATION_SQL = f"""
WITH {GEOGRAPHY_CTES}, levels AS (
    SELECT week_start, municipality_code, ln(1 + greatest(cases, 0) * 100000 / population) AS level,
           level - avg(level) OVER (PARTITION BY week_start) AS z
    FROM weekly
), places AS (
    SELECT a.week_start, a.municipality_code, a.z, count(b.z) AS degree, sum(a.z * b.z) AS products
    FROM levels a LEFT JOIN borders USING (municipality_code)
    LEFT JOIN levels b ON b.week_start = a.week_start AND b.municipality_code = neighbour_code
    GROUP BY ALL
), weeks AS (
    SELECT week_start, count(*) AS n, sum(degree) AS w,
           if(min(z) < max(z), n / w * sum(products) / sum(z * z), NULL) AS morans_i,
           (n - 1) * (2 * n * n * w - 4 * n * sum(degree * degree) + 3 * w * w) - (n + 1) * w * w
               AS spread
    FROM places GROUP BY week_start
)
SELECT week_start, n AS n_municipalities, (w // 2)::BIGINT AS n_borders, morans_i,
       if(spread > 0, (morans_i * (n - 1) + 1) * w * sqrt((n + 1) / spread), NULL) AS z_score
FROM weeks
"""


def hotspot_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group each week's hotspots into outbreak regions using connected components."""
    return geography.find_hotspot_clusters(*_read_geography_tables(spark, tables_dir))


HOTSPOT_CLUSTERS_SQL = f"""
WITH RECURSIVE {GEOGRAPHY_CTES}, linked AS (
    SELECT week_start, municipality_code AS origin, municipality_code FROM hotspots
    UNION
    SELECT l.week_start, origin, neighbour_code
    FROM linked l JOIN borders USING (municipality_code)
    JOIN hotspots h ON h.week_start = l.week_start AND h.municipality_code = neighbour_code
    WHERE origin < neighbour_code
), labelled AS (
    SELECT week_start, municipality_code, min(origin) AS cluster_code FROM linked GROUP BY ALL
)
SELECT labelled.*, count(*) OVER region AS cluster_size,
       (sum(cases) OVER region)::BIGINT AS cluster_cases
FROM labelled JOIN hotspots USING (week_start, municipality_code)
WINDOW region AS (PARTITION BY week_start, cluster_code)
"""


def outbreak_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each outbreak's origin and first week, with its size and cases per active week."""
    return geography.track_outbreaks(hotspot_clusters(spark, tables_dir))


OUTBREAK_TRACKS_SQL = f"""
WITH RECURSIVE members AS (
    SELECT *, {{'week': week_start, 'code': cluster_code}} AS region FROM ({HOTSPOT_CLUSTERS_SQL})
), links AS (
    SELECT DISTINCT a.region, b.region AS other
    FROM members a JOIN members b USING (municipality_code)
    WHERE abs(a.week_start - b.week_start) = 7
), reached AS (
    SELECT region AS origin, region FROM members
    UNION SELECT origin, other FROM reached JOIN links USING (region) WHERE origin < other
), origins AS (SELECT region, min(origin) AS origin FROM reached GROUP BY region)
SELECT origin.week AS first_week, origin.code AS origin_code, week_start, count(*) AS n_regions,
       sum(cluster_size)::BIGINT AS n_municipalities, sum(cluster_cases)::BIGINT AS cases
FROM members JOIN origins USING (region) WHERE municipality_code = cluster_code GROUP BY ALL
"""


def hotspot_buffer_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return weekly buffer zones: all municipality codes within three hops of a hotspot."""
    return geography.find_hotspot_buffer_zones(
        *_read_geography_tables(spark, tables_dir)
    )


HOTSPOT_BUFFER_ZONES_SQL = f"""
WITH RECURSIVE {GEOGRAPHY_CTES}, walks AS (
    SELECT week_start, municipality_code AS origin, municipality_code, 0 AS steps FROM hotspots
    UNION
    SELECT week_start, origin, neighbour_code, steps + 1
    FROM walks JOIN borders USING (municipality_code) WHERE steps < 3
)
SELECT week_start, municipality_code, min(steps) AS crossings,
       first(origin ORDER BY steps, origin) AS hotspot_code
FROM walks GROUP BY ALL
"""


def merged_municipality_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute rolling case statistics using the current, post-merger municipal boundaries."""
    return geography.compute_merged_municipality_statistics(
        case_reports(spark, tables_dir), municipalities(spark, tables_dir)
    )


MERGED_MUNICIPALITY_STATISTICS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT municipality_code AS code, successor_code FROM municipalities
    WHERE successor_code IN (SELECT municipality_code FROM municipalities)
), reached AS (
    SELECT municipality_code, municipality_code AS code FROM municipalities
    UNION SELECT municipality_code, successor_code FROM reached JOIN links USING (code)
), mergers AS (
    SELECT municipality_code,
           coalesce(max(code) FILTER (successor_code IS NULL), municipality_code) AS current_code
    FROM reached LEFT JOIN links USING (code) GROUP BY municipality_code
), members AS (SELECT current_code, count(*) AS n_members FROM mergers GROUP BY ALL), daily AS (
    SELECT current_code, report_date, {sql.MEASURE_TOTALS}
    FROM case_reports JOIN mergers USING (municipality_code) GROUP BY ALL
)
SELECT current_code, window_date, n_members, n_days, cases, cases_avg, cases_stddev
FROM ({sql.windows(keys="current_code")}) JOIN members USING (current_code)
"""


def space_time_cluster_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find space-time clusters with more cases than expected from population and national trend."""
    return scan.scan_space_time_clusters(*_read_geography_tables(spark, tables_dir))
