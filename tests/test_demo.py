"""All dashboards under pseudonyms share their keys and name no school."""

from edupulse.plans.demo import publish
from edupulse.plans.models import Models
from edupulse.plans.refresh import MARTS
from edupulse.sources.tables import load_tables


def test_dashboards_share_keys_and_hide_schools(spark, sf001, tmp_path):
    models = Models(load_tables(spark, sf001))
    found = publish(models, "a secret made up for the test", str(tmp_path))
    assert set(found) == set(MARTS)
    assert not any({"school_id", "student_id"} & set(table.columns) for table in found.values())
    names = {r.school_name for r in models.tables.schools.select("school_name").collect()}
    assert not names & {r.school_name for r in found["school_map"].select("school_name").collect()}
    # schools that only one of two dashboards has are as many by key as by id
    by_key = found["school_performance"].join(found["school_map"], "school_key", "left_anti").count()
    by_id = models.school_performance.join(models.school_map, "school_id", "left_anti").count()
    assert by_key == by_id < found["school_performance"].count()
