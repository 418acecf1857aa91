"""Jobs that process exported mappings and their model-generated conversions."""

from loadwright.plans.migration.exports import (
    field_lineage_paths,
    mapping_attributes,
    mapping_catalog_build,
    mapping_connector_check,
    mapping_fields,
    mapping_intents,
    mapping_lineage_edges,
    mapping_logic,
    mapping_migration_groups,
    mapping_pattern_groups,
    mapping_ports,
    mapping_run_waves,
    mapping_schema_drift,
    mapping_summary,
    mapping_target_schemas,
    table_impact,
    transformation_type_model,
)
from loadwright.plans.migration.outputs import (
    candidate_vote,
    conversion_handover,
    evaluation_accuracy,
    extract_code_blocks,
    fix_pass_scores,
    lint_findings,
    lint_io_rules,
    lint_mapping_coverage,
    lint_merge_rules,
    lint_partition_rules,
    lint_payroll_rules,
    model_scoreboard,
    review_issues,
    split_ddl_dml,
)

__all__ = [
    "candidate_vote",
    "conversion_handover",
    "evaluation_accuracy",
    "extract_code_blocks",
    "field_lineage_paths",
    "fix_pass_scores",
    "lint_findings",
    "lint_io_rules",
    "lint_mapping_coverage",
    "lint_merge_rules",
    "lint_partition_rules",
    "lint_payroll_rules",
    "mapping_attributes",
    "mapping_catalog_build",
    "mapping_connector_check",
    "mapping_fields",
    "mapping_intents",
    "mapping_lineage_edges",
    "mapping_logic",
    "mapping_migration_groups",
    "mapping_pattern_groups",
    "mapping_ports",
    "mapping_run_waves",
    "mapping_schema_drift",
    "mapping_summary",
    "mapping_target_schemas",
    "model_scoreboard",
    "review_issues",
    "split_ddl_dml",
    "table_impact",
    "transformation_type_model",
]
