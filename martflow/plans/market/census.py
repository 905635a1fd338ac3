"""Transformations for the village census (``demografi``), which has one row per imported village record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.text import name_key
from martflow.functions.vectors import total
from martflow.operators.aggregation import group_sum
from martflow.operators.filters import filter_not_missing
from martflow.operators.joins import salted_join
from martflow.operators.ordering import running_totals
from martflow.operators.projection import project, rename

# Source census columns mapped to their analyst-facing names.
READABLE_NAMES = {
    "lls2020_prov": "Provinsi",
    "lls2020_kabkot": "Kab/Kota",
    "lls2020_kec": "Kecamatan",
    "lls2020_desa": "Desa/Kelurahan",
    "first_d19_jumlah_pen": "Jumlah_Penduduk",
    "first_d19_u15": "Jumlah_Usia_15-19_tahun",
    "first_d19_u20": "Jumlah_Usia_20-24_tahun",
    "first_d19_u25": "Jumlah_Usia_25-29_tahun",
    "first_d19_u30": "Jumlah_Usia_30-34_tahun",
    "first_d19_u35": "Jumlah_Usia_35-39_tahun",
    "first_d19_u40": "Jumlah_Usia_40-44_tahun",
    "first_d19_pelajar_ma": "Jumlah_Pelajar&Mahasiswa",
    "first_d19_aparatur_p": "Jumlah_Pekerja_ASN",
    "first_d19_tenaga_pen": "Jumlah_Pekerja_Pengajar",
    "first_d19_wiraswasta": "Jumlah_Pekerja_Wiraswasta",
    "first_d19_tenaga_kes": "Jumlah_Pekerja_Nakes",
    "first_d19_pensiunan": "Jumlah_Pensiunan",
    "first_d19_lainnya": "Jumlah_Pekerjaan_Lainnya",
    "first_lls2021_avg_income": "Pendapatan_Rata_Rata",
    "first_lls2021_avg_expend": "Pengeluaran_Rata_Rata",
    "first_sen19_pop_a": "Jumlah_SES_A",
    "first_sen19_pop_a1": "Jumlah_SES_A1",
    "first_sen19_pop_a2": "Jumlah_SES_A2",
    "first_sen19_pop_b": "Jumlah_SES_B",
    "WKT": "WKT",
}

# Source column names used by the reports.
PROVINCE = "lls2020_prov"
REGENCY = "lls2020_kabkot"
DISTRICT = "lls2020_kec"
VILLAGE = "lls2020_desa"
POPULATION = "first_d19_jumlah_pen"
AGE_BANDS = (
    "first_d19_u15",
    "first_d19_u20",
    "first_d19_u25",
    "first_d19_u30",
    "first_d19_u35",
    "first_d19_u40",
)
STUDENTS = "first_d19_pelajar_ma"
# Students, civil servants, teachers, the self-employed, health workers, pensioners and others.
OCCUPATIONS = (
    "first_d19_pelajar_ma",
    "first_d19_aparatur_p",
    "first_d19_tenaga_pen",
    "first_d19_wiraswasta",
    "first_d19_tenaga_kes",
    "first_d19_pensiunan",
    "first_d19_lainnya",
)
INCOME = "first_lls2021_avg_income"
SPENDING = "first_lls2021_avg_expend"
CLASS_A = "first_sen19_pop_a"
CLASS_A1 = "first_sen19_pop_a1"
CLASS_A2 = "first_sen19_pop_a2"
CLASS_B = "first_sen19_pop_b"
GEOMETRY = "WKT"

# District names are not unique across regencies, so districts need a composite key.
DISTRICT_KEY = ("province", "regency", "district")


def readable_census(census: DataFrame) -> DataFrame:
    """Select the 25 columns used in market analysis and rename them with ``READABLE_NAMES``."""
    return project(census, READABLE_NAMES)


def ses_by_district(readable: DataFrame) -> DataFrame:
    """Aggregate ``readable_census`` output into ``Total_SES_A`` by raw province, regency and district name.

    Villages missing any of the three names are excluded. A district with no class-A values gets 0.
    """
    group_columns = ("Provinsi", "Kab/Kota", "Kecamatan")
    totals_df = group_sum(
        filter_not_missing(readable, *group_columns), group_columns, "Jumlah_SES_A"
    )
    return rename(totals_df, {"Jumlah_SES_A": "Total_SES_A"})


def filter_located_villages(census: DataFrame) -> DataFrame:
    """Keep records that have a province, regency and district."""
    return filter_not_missing(census, PROVINCE, REGENCY, DISTRICT)


def villages_by_district(census: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the normalized ``DISTRICT_KEY`` followed by ``columns``, excluding villages with an incomplete key."""
    key_columns = (
        name_key(source).alias(name)
        for source, name in zip((PROVINCE, REGENCY, DISTRICT), DISTRICT_KEY)
    )
    return filter_located_villages(census).select(*key_columns, *columns)


def demographic_profile(census: DataFrame) -> DataFrame:
    """Summarize each district's young adults, students, class-A/B residents, and per-capita income and spending."""

    def sum_counts(*count_columns: str) -> Column:
        return total(F.coalesce(F.sum(name), F.lit(0)) for name in count_columns)

    def population_weighted_mean(mean_column: str) -> Column:
        weight = F.when(
            (F.col(POPULATION) > 0) & (F.abs(mean_column) < float("inf")),
            F.col(POPULATION),
        )
        return F.sum(weight * F.col(mean_column)) / F.sum(weight)

    population = sum_counts(POPULATION)
    class_ab = sum_counts(CLASS_A, CLASS_B)
    return (
        villages_by_district(
            census, POPULATION, *AGE_BANDS, STUDENTS, CLASS_A, CLASS_B, INCOME, SPENDING
        )
        .groupBy(*DISTRICT_KEY)
        .agg(
            F.count(F.lit(1)).alias("records"),
            population.alias("population"),
            sum_counts(*AGE_BANDS).alias("aged_15_44"),
            sum_counts(STUDENTS).alias("students"),
            class_ab.alias("class_ab"),
            F.when(population > 0, class_ab / population).alias("class_ab_share"),
            population_weighted_mean(INCOME).alias("mean_income"),
            population_weighted_mean(SPENDING).alias("mean_spending"),
        )
    )


def affluence_rank(census: DataFrame) -> DataFrame:
    """Rank villages with class-A residents by that count, descending, and add the cumulative count and share.

    Tied villages share all three metrics, so these are computed once per distinct count and joined back. This avoids
    sorting the village rows.
    """
    villages_df = census.filter(F.col(CLASS_A) > 0).select(
        "objectid", F.col(VILLAGE).alias("village"), F.col(CLASS_A).alias("ses_a")
    )
    histogram_df = villages_df.groupBy("ses_a").agg(
        F.count(F.lit(1)).alias("villages"), F.sum("ses_a").alias("residents")
    )
    cumulative = F.col("residents_total") - F.col("residents_below")
    ranks_df = running_totals(
        histogram_df, [], "ses_a", ["villages", "residents"]
    ).select(
        "ses_a",
        (
            F.col("villages_total") - F.col("villages_below") - F.col("villages") + 1
        ).alias("ses_rank"),
        cumulative.alias("cumulative_ses_a"),
        (cumulative / F.col("residents_total")).alias("cumulative_share"),
    )
    ranked_villages_df = salted_join(
        villages_df, ranks_df, ["ses_a"], spread_by=["objectid"]
    )
    return ranked_villages_df.select("objectid", "village", *ranks_df.columns)
