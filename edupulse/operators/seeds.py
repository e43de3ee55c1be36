"""Starting rows of the reference dimensions, loaded only where their id does not exist yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of each dimension, the id first, and its starting rows.
SEEDS = {
    "grade": ("grade_id string, grade_label string, grade_level int",
              [("GR00", "Non-grade", 0), *[(f"GR{n:02}", f"Grade {n}", n) for n in range(1, 13)]]),
    "language": ("language_id string, language_name string", [
        ("LANG_EN", "English"), ("LANG_AM", "Amharic"), ("LANG_OM", "Afan Oromo"), ("LANG_TI", "Tigrinya"),
        ("LANG_SO", "Somali"), ("LANG_SI", "Sidamic"), ("LANG_AF", "Afar")]),
    "content_type": ("content_type_id string, content_type_name string", [
        ("CT_VIDEO", "Video"), ("CT_TEXT", "Textbook"), ("CT_QUIZ", "Quiz"), ("CT_EXAM", "Exam"), ("CT_SIM", "Simulation"),
        ("CT_GAME", "Game"), ("CT_RADIO", "Radio"), ("CT_LAB", "Science Lab"), ("CT_CODE", "Coding"), ("CT_PDF", "PDF"),
        ("CT_AUDIO", "Audio")]),
    "platform": ("platform_id string, platform_name string, platform_type string, tracking_depth string, "
                 "tracking_method string, is_offline boolean, has_ai boolean", [
        ("PLT_OA", "Offline Academy", "Offline", "full", "xapi_custom", True, False), ("PLT_CS", "Studio", "Offline", "full", "xapi_custom", True, False),
        ("PLT_GAME", "Game Apps", "Offline", "full", "xapi_custom", True, False), ("PLT_RADIO", "Radio", "Offline", "partial", "xapi_custom", True, False),
        ("PLT_LAB", "Science Lab", "Offline", "full", "xapi_custom", True, False), ("PLT_MANUAL", "Parenting Manuals", "Offline", "click_only", "xapi_native", True, False),
        ("PLT_PHET", "PhET Simulations", "Offline", "partial", "scorm", True, False), ("PLT_RACHEL", "Rachel", "Offline", "click_only", "url_only", True, False),
        ("PLT_H5P", "H5P", "Offline", "full", "xapi_native", True, False), ("PLT_W3", "W3Schools", "Flexible", "click_only", "url_only", False, False),
        ("PLT_LTI", "LTI External", "Flexible", "partial", "lti", False, False), ("PLT_SCORM", "SCORM Package", "Offline", "partial", "scorm", True, False)]),
    "ai_service": ("ai_service_id string, ai_type string, ai_scope string, ai_mode string", [
        ("AI_ASSIST", "AI Assistance", "CurriculumOnly", "moodle_plugin"), ("AI_QUERY", "AI Query", "GeneralQuery", "standalone_app")]),
    "role": ("role_id string, role_name string", [
        ("ROL_STU", "Student"), ("ROL_TEA", "Teacher"), ("ROL_PRIN", "Principal"), ("ROL_VPRIN", "Vice Principal"),
        ("ROL_DEPT", "Department Head"), ("ROL_ADM", "School Admin"), ("ROL_CURR", "Curriculum Coordinator"),
        ("ROL_ICT", "ICT Coordinator"), ("ROL_SNE", "Special Needs Coordinator"), ("ROL_REG", "Regional Monitor"),
        ("ROL_PROG", "Programme Officer")]),
    "region": ("region_id string, region_name string, country string", [
        (region, name, "Ethiopia") for region, name in (
            ("ET-AA", "Addis Ababa"), ("ET-OR", "Oromia"), ("ET-AM", "Amhara"), ("ET-TI", "Tigray"), ("ET-SO", "Somali"),
            ("ET-AF", "Afar"), ("ET-BN", "Benshangul-Gumuz"), ("ET-GA", "Gambella"), ("ET-HA", "Harari"), ("ET-SN", "SNNPR"),
            ("ET-SW", "South West Ethiopia"), ("ET-SI", "Sidama"), ("ET-DD", "Dire Dawa"), ("ET-CN", "Central Ethiopia"))]),
    "subject": ("subject_id string, subject_name string", [
        ("SUBJ_MATH", "Mathematics"), ("SUBJ_ENG", "English"), ("SUBJ_AMH", "Amharic"), ("SUBJ_SCI", "General Science"),
        ("SUBJ_BIO", "Biology"), ("SUBJ_CHEM", "Chemistry"), ("SUBJ_PHY", "Physics"), ("SUBJ_SOC", "Social Studies"),
        ("SUBJ_HIST", "History"), ("SUBJ_GEO", "Geography"), ("SUBJ_CIV", "Civics and Ethics"), ("SUBJ_ICT", "ICT and Computing"),
        ("SUBJ_PE", "Physical Education"), ("SUBJ_ART", "Art and Music"), ("SUBJ_REL", "Religious Education")]),
}


def seeded(spark: SparkSession, dimension: str, stored: DataFrame | None = None) -> DataFrame:
    """The stored rows of a dimension, unchanged, and the starting rows whose id they lack; `origin` tells which."""
    columns, rows = SEEDS[dimension]
    start = spark.createDataFrame(rows, columns)
    if stored is None:
        return start.withColumn("origin", F.lit("seed"))
    key = f"{dimension}_id"
    new = start.join(stored.select(key), key, "left_anti")
    if "is_active" in stored.columns:
        new = new.withColumn("is_active", F.lit(True))
    origin = F.coalesce("origin", F.lit("stored")).alias("origin") if "origin" in stored.columns else F.lit("stored").alias("origin")
    old = stored.select(*[c for c in stored.columns if c != "origin"], origin)
    return old.unionByName(new.withColumn("origin", F.lit("seed")), allowMissingColumns=True)
