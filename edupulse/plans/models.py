"""The model graph: raw landing → accepted log → staging → core → dashboards.

`Models` builds each DataFrame lazily and once per instance, so models that
feed several others share one logical plan (Catalyst then optimises across
model boundaries). The ingest cuts lineage, inside its acceptance rounds and
where it writes the accepted log that all models read.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from edupulse.operators import core, ingest, marts, staging
from edupulse.operators.settings import Thresholds, thresholds
from edupulse.session import store
from edupulse.sources.tables import Tables


class Models:
    def __init__(self, tables: Tables, limits: Thresholds | None = None):
        self.tables = tables
        self._limits = limits

    @cached_property
    def limits(self) -> Thresholds:
        return self._limits or thresholds(self.tables.settings)

    # --- ingest ----------------------------------------------------------------
    @cached_property
    def ingest(self) -> ingest.IngestResult:
        return ingest.central_ingest(self.tables.statement_landing)

    def accepted_log(self) -> DataFrame:
        """The accepted statement log without payloads, for the caller to write."""
        found = ingest.central_ingest(self.tables.statement_landing, payload=False).accepted
        checks = [c for c in found.columns if c.startswith("has_")]
        return found.drop(*ingest.INTERNAL_COLUMNS, *checks)

    @cached_property
    def accepted(self) -> DataFrame:
        """The accepted log, written once: models read the columns they need instead of
        parsing the landing table again."""
        return store(self.accepted_log(), "accepted")

    # --- staging ---------------------------------------------------------------
    @cached_property
    def session_events(self) -> DataFrame:
        return staging.session_events(self.accepted)

    @cached_property
    def teacher_session_events(self) -> DataFrame:
        return staging.teacher_session_events(self.accepted)

    @cached_property
    def content_usage_events(self) -> DataFrame:
        return staging.content_usage_events(self.accepted)

    @cached_property
    def assessment_events(self) -> DataFrame:
        return staging.assessment_events(self.accepted)

    @cached_property
    def ai_usage_events(self) -> DataFrame:
        return staging.ai_usage_events(self.accepted)

    @cached_property
    def heartbeats(self) -> DataFrame:
        return staging.heartbeat_events(self.accepted)

    # --- core ------------------------------------------------------------------
    @cached_property
    def student_daily_engagement(self) -> DataFrame:
        return core.student_daily_engagement(self.session_events, self.heartbeats)

    @cached_property
    def school_daily_summary(self) -> DataFrame:
        return core.school_daily_summary(self.student_daily_engagement, self.ai_usage_events,
                                         self.content_usage_events)

    @cached_property
    def content_performance(self) -> DataFrame:
        return core.content_performance(self.content_usage_events)

    @cached_property
    def learning_consistency(self) -> DataFrame:
        lim = self.limits
        return core.learning_consistency(self.student_daily_engagement, lim.streak_long_days,
                                         lim.streak_medium_days, lim.streak_short_days)

    @cached_property
    def first_week_activation(self) -> DataFrame:
        return core.first_week_activation(self.tables.students, self.student_daily_engagement)

    @cached_property
    def equity_participation(self) -> DataFrame:
        return core.equity_participation(self.tables.students, self.student_daily_engagement)

    @cached_property
    def teacher_daily_activity(self) -> DataFrame:
        return core.teacher_daily_activity(self.teacher_session_events)

    @cached_property
    def ai_impact_by_student(self) -> DataFrame:
        return core.ai_impact_by_student(self.assessment_events, self.ai_usage_events)

    @cached_property
    def ai_impact_by_group(self) -> DataFrame:
        return core.ai_impact_by_group(self.ai_impact_by_student, self.limits.ai_control_group_min)

    @cached_property
    def platform_availability(self) -> DataFrame:
        return core.platform_availability(self.tables.sync_log)

    # --- dashboards ------------------------------------------------------------
    @cached_property
    def ai_comparison(self) -> DataFrame:
        return marts.ai_comparison(self.ai_impact_by_group)

    @cached_property
    def ai_usage_by_student(self) -> DataFrame:
        return marts.ai_usage_by_student(self.ai_usage_events)

    @cached_property
    def cohort_retention(self) -> DataFrame:
        return marts.cohort_retention(self.student_daily_engagement)

    def data_completeness(self, as_of="2025-06-20") -> DataFrame:
        t = self.tables
        return marts.data_completeness(t.schools, self.school_daily_summary, t.sync_log, as_of)

    def ingest_quality_today(self, report_date="2025-03-17") -> DataFrame:
        t = self.tables
        return marts.ingest_quality_today(self.accepted, t.sync_log, t.import_log, report_date)

    @cached_property
    def gender_parity(self) -> DataFrame:
        return marts.gender_parity(self.equity_participation)

    @cached_property
    def student_engagement_summary(self) -> DataFrame:
        return marts.student_engagement_summary(self.student_daily_engagement,
                                                self.learning_consistency, self.first_week_activation)

    def content_performance_flags(self, as_of="2025-06-30") -> DataFrame:
        return marts.content_performance_flags(self.content_performance, as_of)

    @cached_property
    def content_source_risk(self) -> DataFrame:
        t = self.tables
        return marts.content_source_risk(self.content_performance, t.contents, t.providers,
                                         self.limits.provider_risk_flag)

    def device_infrastructure(self, refreshed_at=None) -> DataFrame:
        return marts.device_infrastructure(self.platform_availability, refreshed_at)

    @cached_property
    def executive_overview(self) -> DataFrame:
        t = self.tables
        return marts.executive_overview(self.school_daily_summary, t.schools, t.regions, t.students)

    @cached_property
    def platform_analytics(self) -> DataFrame:
        return marts.platform_analytics(self.student_daily_engagement, self.content_performance,
                                        self.ai_usage_events, self.tables.platforms,
                                        self.limits.platform_risk_flag)

    @cached_property
    def school_map(self) -> DataFrame:
        t = self.tables
        return marts.school_map(t.schools, t.regions, self.school_daily_summary)

    @cached_property
    def school_performance(self) -> DataFrame:
        return marts.school_performance(self.school_daily_summary, self.tables.schools)
