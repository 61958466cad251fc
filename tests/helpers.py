import math
from collections import Counter

import duckdb


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    return v


def rows(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck(sf_dir, sql):
    con = duckdb.connect()
    for t in ["detection", "sky_object", "delivery_file", "delivery_line", "zone_request", "filter_band"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf_dir}/{t}.parquet'")
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def points(spark, items):
    """A small point table (source_id, ra, decl) made up for a test."""
    return spark.createDataFrame(items, "source_id long, ra double, decl double")
