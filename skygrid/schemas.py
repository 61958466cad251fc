"""Declared schemas of the catalogue tables and of the index metadata.

The detection (``Source``) table has 107 columns and the object (``Object``)
table 229.  Column order matters: delivered text files carry fields by
position, so the lists below are in declared order.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "smallint": T.ShortType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
}

# Source (detection) columns in declared order, as (name, type).  NUMBER(19,0)
# and NUMBER(10,0) are bigint, NUMBER(5,0) int, NUMBER(3,0) smallint, floats double.
SOURCE_COLUMNS = [
    ("sourceId", "bigint"), ("scienceCcdExposureId", "bigint"), ("filterId", "smallint"),
    ("objectId", "bigint"), ("movingObjectId", "bigint"), ("procHistoryId", "bigint"),
    ("ra", "double"), ("raSigmaForDetection", "double"), ("raSigmaForWcs", "double"),
    ("decl", "double"), ("declSigmaForDetection", "double"), ("declSigmaForWcs", "double"),
    ("htmId20", "bigint"),
    ("xFlux", "double"), ("xFluxSigma", "double"), ("yFlux", "double"), ("yFluxSigma", "double"),
    ("raFlux", "double"), ("raFluxSigma", "double"), ("declFlux", "double"), ("declFluxSigma", "double"),
    ("xPeak", "double"), ("yPeak", "double"), ("raPeak", "double"), ("declPeak", "double"),
    ("xAstrom", "double"), ("xAstromSigma", "double"), ("yAstrom", "double"), ("yAstromSigma", "double"),
    ("raAstrom", "double"), ("raAstromSigma", "double"), ("declAstrom", "double"),
    ("declAstromSigma", "double"), ("raObject", "double"), ("declObject", "double"),
    ("taiMidPoint", "double"), ("taiRange", "double"),
    ("psfFlux", "double"), ("psfFluxSigma", "double"), ("apFlux", "double"), ("apFluxSigma", "double"),
    ("modelFlux", "double"), ("modelFluxSigma", "double"), ("petroFlux", "double"),
    ("petroFluxSigma", "double"), ("instFlux", "double"), ("instFluxSigma", "double"),
    ("nonGrayCorrFlux", "double"), ("nonGrayCorrFluxSigma", "double"), ("atmCorrFlux", "double"),
    ("atmCorrFluxSigma", "double"), ("apDia", "double"), ("Ixx", "double"),
    ("IxxSigma", "double"), ("Iyy", "double"), ("IyySigma", "double"), ("Ixy", "double"),
    ("IxySigma", "double"), ("psfIxx", "double"), ("psfIxxSigma", "double"), ("psfIyy", "double"),
    ("psfIyySigma", "double"), ("psfIxy", "double"), ("psfIxySigma", "double"),
    ("e1_SG", "double"), ("e1_SG_Sigma", "double"), ("e2_SG", "double"), ("e2_SG_Sigma", "double"),
    ("resolution_SG", "double"), ("shear1_SG", "double"), ("shear1_SG_Sigma", "double"),
    ("shear2_SG", "double"), ("shear2_SG_Sigma", "double"), ("sourceWidth_SG", "double"),
    ("sourceWidth_SG_Sigma", "double"), ("shapeFlag_SG", "int"),
    ("snr", "double"), ("chi2", "double"), ("sky", "double"), ("skySigma", "double"),
    ("extendedness", "int"),
    ("flux_Gaussian", "double"), ("flux_Gaussian_Sigma", "double"), ("flux_ESG", "double"),
    ("flux_ESG_Sigma", "double"), ("sersicN_SG", "double"), ("sersicN_SG_Sigma", "double"),
    ("radius_SG", "double"), ("radius_SG_Sigma", "double"),
    ("flux_flux_SG_Cov", "double"), ("flux_e1_SG_Cov", "double"), ("flux_e2_SG_Cov", "double"),
    ("flux_radius_SG_Cov", "double"), ("flux_sersicN_SG_Cov", "double"), ("e1_e1_SG_Cov", "double"),
    ("e1_e2_SG_Cov", "double"), ("e1_radius_SG_Cov", "double"),
    ("e1_sersicN_SG_Cov", "double"), ("e2_e2_SG_Cov", "double"), ("e2_radius_SG_Cov", "double"),
    ("e2_sersicN_SG_Cov", "double"), ("radius_radius_SG_Cov", "double"),
    ("radius_sersicN_SG_Cov", "double"), ("sersicN_sersicN_SG_Cov", "double"),
    ("flagForAssociation", "int"), ("flagForDetection", "bigint"), ("flagForWcs", "int"),
]

# Source columns declared NOT NULL.
SOURCE_REQUIRED = [
    "sourceId", "filterId", "procHistoryId", "ra", "raSigmaForWcs", "decl",
    "declSigmaForWcs", "htmId20", "taiMidPoint", "snr", "chi2",
]

# Object columns before the per-filter blocks, in declared order.
_OBJECT_HEAD = [
    ("objectId", "bigint"), ("iauId", "string"),
    ("ra_PS", "double"), ("ra_PS_Sigma", "double"), ("decl_PS", "double"),
    ("decl_PS_Sigma", "double"), ("radecl_PS_Cov", "double"), ("htmId20", "bigint"),
    ("ra_SG", "double"), ("ra_SG_Sigma", "double"), ("decl_SG", "double"), ("decl_SG_Sigma", "double"),
    ("radecl_SG_Cov", "double"), ("raRange", "double"), ("declRange", "double"), ("muRa_PS", "double"),
    ("muRa_PS_Sigma", "double"), ("muDecl_PS", "double"), ("muDecl_PS_Sigma", "double"),
    ("muRaDecl_PS_Cov", "double"), ("parallax_PS", "double"), ("parallax_PS_Sigma", "double"),
    ("canonicalFilterId", "smallint"), ("extendedness", "int"),
    ("varProb", "double"), ("earliestObsTime", "double"), ("latestObsTime", "double"),
    ("meanObsTime", "double"), ("flags", "bigint"),
]

# The photometric filters, in the order their column blocks appear.
FILTER_LETTERS = ["u", "g", "r", "i", "z", "y"]

# Suffixes of one per-filter block of the Object table, in declared order.
_OBJECT_FILTER_BLOCK = [
    ("NumObs", "bigint"), ("Extendedness", "int"),
    ("VarProb", "double"), ("RaOffset_PS", "double"), ("RaOffset_PS_Sigma", "double"),
    ("DeclOffset_PS", "double"), ("DeclOffset_PS_Sigma", "double"), ("RaDeclOffset_PS_Cov", "double"),
    ("RaOffset_SG", "double"), ("RaOffset_SG_Sigma", "double"),
    ("DeclOffset_SG", "double"), ("DeclOffset_SG_Sigma", "double"), ("RaDeclOffset_SG_Cov", "double"),
    ("LnL_PS", "double"), ("LnL_SG", "double"), ("Flux_PS", "double"), ("Flux_PS_Sigma", "double"),
    ("Flux_ESG", "double"),
    ("Flux_ESG_Sigma", "double"), ("Flux_Gaussian", "double"), ("Flux_Gaussian_Sigma", "double"),
    ("Timescale", "double"), ("EarliestObsTime", "double"), ("LatestObsTime", "double"),
    ("SersicN_SG", "double"), ("SersicN_SG_Sigma", "double"),
    ("E1_SG", "double"), ("E1_SG_Sigma", "double"), ("E2_SG", "double"), ("E2_SG_Sigma", "double"),
    ("Radius_SG", "double"), ("Radius_SG_Sigma", "double"),
    ("Flags", "bigint"),
]

# Object columns after the per-filter blocks.
_OBJECT_TAIL = [("chunkId", "bigint"), ("subChunkId", "bigint")]

OBJECT_COLUMNS = (
    _OBJECT_HEAD
    + [(letter + suffix, kind) for letter in FILTER_LETTERS for suffix, kind in _OBJECT_FILTER_BLOCK]
    + _OBJECT_TAIL
)

OBJECT_REQUIRED = ["objectId", "ra_PS", "decl_PS", "htmId20"]


def struct_type(columns: list[tuple[str, str]]) -> T.StructType:
    """Builds a nullable StructType from (name, type) pairs."""
    return T.StructType([T.StructField(name, _TYPES[kind], True) for name, kind in columns])


SOURCE_SCHEMA = struct_type(SOURCE_COLUMNS)
OBJECT_SCHEMA = struct_type(OBJECT_COLUMNS)

# The columns most jobs report for a detection row.
DETECTION_SUMMARY = [
    "sourceId", "scienceCcdExposureId", "objectId", "procHistoryId",
    "ra", "decl", "taiMidPoint", "psfFlux", "flagForDetection",
]

# Stable tie-break for ordering detections: a source in one processing run.
DETECTION_TIE = ["sourceId", "procHistoryId"]

MANIFEST_SCHEMA = T.StructType([
    T.StructField("cell_id", T.LongType(), False),
    T.StructField("min_decl", T.DoubleType(), True),
    T.StructField("max_decl", T.DoubleType(), True),
    T.StructField("min_ra", T.DoubleType(), True),
    T.StructField("max_ra", T.DoubleType(), True),
    T.StructField("n_rows", T.LongType(), False),
])

MANIFEST_COLUMNS = [f.name for f in MANIFEST_SCHEMA.fields]
