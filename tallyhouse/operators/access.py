"""Department-level access control, evaluated in bulk for all users and requests.

Admins can access everything. Other users can access the active departments assigned to them. An
empty set of departments always means no access, never unrestricted access.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import count_percent
from tallyhouse.functions.periods import wall_clock
from tallyhouse.functions.text import (
    sorted_distinct_codes,
    null_safe_array_contains,
    split_codes,
)
from tallyhouse.operators.keyed import latest_per_key, join_aggregate
from tallyhouse.operators.ordering import get_top_n, with_row_number
from tallyhouse.operators.scopes import with_listed_departments
from tallyhouse.runtime import materialize

ADMIN, MANAGER = "Admin", "Manager"
PAGE_SIZE = 20


def is_admin() -> Column:
    """Return whether an account has the admin role."""
    return null_safe_array_contains("role_names", ADMIN)


def is_disabled(now: datetime) -> Column:
    """Return whether an account's lockout ends after ``now``."""
    return F.coalesce(F.col("lockout_end") > wall_clock(now), F.lit(False))


def get_department_grants(accounts: DataFrame, departments: DataFrame) -> DataFrame:
    """Return one row per account and assigned active department, with an ``is_primary`` flag."""
    primary = F.filter("assignments", lambda assignment: assignment["is_primary"])
    exploded = accounts.withColumn(
        "primary_codes", primary["department_code"]
    ).withColumn(
        "department_code", F.explode(F.array_distinct("assignments.department_code"))
    )
    is_primary = null_safe_array_contains(
        "primary_codes", F.col("department_code")
    ).alias("is_primary")
    active = departments.filter("is_active")
    return exploded.select("user_id", "department_code", is_primary).join(
        active.select("department_code", "department_id", "department_name"),
        "department_code",
    )


def _with_allowed_departments(accounts: DataFrame, departments: DataFrame) -> DataFrame:
    return with_listed_departments(
        accounts,
        "user_id",
        "assignments.department_code",
        departments.filter("is_active"),
    ).select("user_id", is_admin().alias("is_admin"), "departments")


def _home_department() -> Column:
    return F.min_by("department_id", F.struct(~F.col("is_primary"), "department_id"))


def _first_department_by_name() -> Column:
    selectable = F.when(
        F.col("department_id") > 0, F.struct("department_name", "department_id")
    )
    return F.min(selectable)["department_id"]


def _filter_events(audit_log: DataFrame, action_type: str) -> DataFrame:
    return audit_log.filter(F.col("action_type") == action_type)


def filter_visible_rows(
    accounts: DataFrame, departments: DataFrame, df: DataFrame
) -> DataFrame:
    """Join each account to the rows of ``df`` that belong to its departments.

    An admin gets a single marker row with ``sees_all`` set instead of a copy of the whole table.
    """
    grants = get_department_grants(accounts.filter(~is_admin()), departments).select(
        "user_id", "department_id"
    )
    scoped = grants.join(df, "department_id").select(
        "user_id", *df.columns, F.lit(False).alias("sees_all")
    )
    admins = accounts.filter(is_admin()).select(
        "user_id", F.lit(True).alias("sees_all")
    )
    return scoped.unionByName(admins, allowMissingColumns=True)


def compute_overall_completion(
    accounts: DataFrame, departments: DataFrame, completion: DataFrame
) -> DataFrame:
    """Aggregate one month's ``completion`` per account, over the departments it can access.

    The percentage is computed from the summed counts and rounded half to even.
    """
    count_cols = ["employee_count", "complete_employees", "total_kpis", "done"]
    completion = materialize(completion.select("department_id", *count_cols))
    totals = F.struct(
        F.count("*").alias("department_count"),
        *[F.sum(name).alias(name) for name in count_cols]
    )
    scoped = get_department_grants(accounts, departments).join(
        completion, "department_id"
    )
    visible_totals = F.when(is_admin(), completion.agg(totals).scalar()).otherwise(
        F.col("own")
    )
    completion_pct = F.bround(count_percent(F.col("done"), F.col("total_kpis")), 1)
    return (
        accounts.join(
            scoped.groupBy("user_id").agg(totals.alias("own")), "user_id", "left"
        )
        .select("user_id", visible_totals.alias("seen"))
        .select("user_id", "seen.*")
        .fillna(0)
        .withColumn("completion_pct", F.zeroifnull(completion_pct).cast("decimal(5,1)"))
    )


def resolve_effective_department(
    audit_log: DataFrame, accounts: DataFrame, departments: DataFrame
) -> DataFrame:
    """Return the department shown for each dashboard request and whether access was denied."""
    resolved = with_effective_department(
        _filter_events(audit_log, "VIEW_DASHBOARD"), accounts, departments
    )
    return resolved.select("audit_id", "user_id", "department_id", "denied")


def with_effective_department(
    requests: DataFrame, accounts: DataFrame, departments: DataFrame
) -> DataFrame:
    """Add ``department_id``, ``denied`` and ``is_admin`` to requests from known users.

    ``detail`` holds the requested department code. A denied or empty request falls back to the
    user's home department or, if that is not selectable, the first selectable department by name.
    """
    grants_by_user = get_department_grants(
        accounts.filter(~is_admin()), departments
    ).groupBy("user_id")
    profiles = accounts.select("user_id", is_admin().alias("is_admin")).join(
        grants_by_user.agg(
            F.collect_list("department_code").alias("allowed_codes"),
            _home_department().alias("home"),
            _first_department_by_name().alias("first_by_name"),
        ),
        "user_id",
        "left",
    )
    selectable = departments.filter("is_active AND department_id > 0")
    code_lookup = selectable.groupBy(F.col("department_code").alias("detail")).agg(
        F.min("department_id").alias("requested")
    )
    resolved = join_aggregate(requests, code_lookup, "detail")

    admin, home_id = F.col("is_admin"), F.col("home")
    has_code = F.coalesce(F.col("detail") != "", F.lit(False))
    denied = (
        has_code & ~admin & ~null_safe_array_contains("allowed_codes", F.col("detail"))
    )
    candidate_id = F.when(has_code & ~denied, F.col("requested")).when(
        home_id > 0, home_id
    )
    admin_default_id = selectable.agg(_first_department_by_name()).scalar()
    effective_id = F.coalesce(
        candidate_id, "first_by_name", F.when(admin, admin_default_id)
    )
    return join_aggregate(resolved, profiles, "user_id", "inner").select(
        *requests.columns,
        effective_id.alias("department_id"),
        denied.alias("denied"),
        "is_admin"
    )


def intersect_scope(
    audit_log: DataFrame, accounts: DataFrame, departments: DataFrame
) -> DataFrame:
    """Restrict each monitoring request to its user's departments; an empty request selects all."""
    profiles = _with_allowed_departments(accounts, departments).select(
        "user_id",
        "is_admin",
        F.array_distinct("departments.department_code").alias("allowed"),
    )
    requests = _filter_events(audit_log, "VIEW_MONITORING").withColumn(
        "asked", split_codes("detail")
    )
    admin = F.col("is_admin")
    is_empty_request = F.array_size("asked") == 0
    scope = (
        F.when(admin, F.when(~is_empty_request, F.col("asked")))
        .when(is_empty_request, F.col("allowed"))
        .otherwise(F.array_intersect("allowed", "asked"))
    )
    scoped = join_aggregate(requests, profiles, "user_id", "inner").withColumn(
        "scope", F.sort_array(scope)
    )
    return scoped.select(
        "audit_id",
        (admin & is_empty_request).alias("sees_all"),
        F.array_join("scope", ",").alias("department_codes"),
        F.array_size("scope").cast("bigint").alias("department_count"),
    )


def find_manageable_subscriptions(
    accounts: DataFrame, departments: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Summarize, per account, subscriptions whose non-empty scope is a subset of its departments.

    Accounts are never joined directly to subscriptions. Department sets are deduplicated on both
    sides, and each scope is compared only with the sets containing its least frequently granted
    department, so a department granted to almost everyone does not cause a join explosion.
    """
    department_ids = F.col("departments.department_id")
    profiles = materialize(
        _with_allowed_departments(accounts, departments).select(
            "user_id", "is_admin", department_ids.alias("allowed")
        )
    )
    inverted_index = (
        profiles.select("allowed").distinct().withColumn("anchor", F.explode("allowed"))
    )

    stats = F.struct(
        F.count("*").alias("subscription_count"),
        F.min("subscription_id").alias("first_subscription_id"),
        F.max("subscription_id").alias("last_subscription_id"),
    )
    scopes = (
        with_listed_departments(
            subscriptions, "subscription_id", "department_codes", departments
        )
        .groupBy(department_ids.alias("scope"))
        .agg(stats.alias("span"))
        .withColumn("anchor", F.explode("scope"))
    )
    keyed_scopes = (
        join_aggregate(scopes, inverted_index.groupBy("anchor").count(), "anchor")
        .groupBy("scope", "span")
        .agg(
            F.min_by("anchor", F.struct(F.zeroifnull("count"), "anchor")).alias(
                "anchor"
            )
        )
    )
    merged_stats = F.struct(
        F.sum("span.subscription_count").alias("subscription_count"),
        F.min("span.first_subscription_id").alias("first_subscription_id"),
        F.max("span.last_subscription_id").alias("last_subscription_id"),
    )
    manageable = (
        inverted_index.join(keyed_scopes, "anchor")
        .filter(F.array_size(F.array_except("scope", "allowed")) == 0)
        .groupBy("allowed")
        .agg(merged_stats.alias("own"))
    )
    visible_stats = F.when(
        F.col("is_admin"), subscriptions.agg(stats).scalar()
    ).otherwise(F.col("own"))
    per_account = join_aggregate(profiles, manageable, "allowed").select(
        "user_id", visible_stats.alias("seen")
    )
    return per_account.select("user_id", "seen.*").fillna({"subscription_count": 0})


def find_coverage_gaps(
    accounts: DataFrame, departments: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Return one row per account and gap: a manager without departments, or no subscription."""
    home_departments = (
        get_department_grants(accounts, departments)
        .groupBy("user_id")
        .agg(_home_department().alias("primary_department_id"))
    )
    subscription_counts = subscriptions.groupBy("user_id").agg(
        F.count("*").alias("subscriptions")
    )
    is_unassigned = null_safe_array_contains("role_names", MANAGER) & (
        F.array_size("assignments") == 0
    )
    gaps = F.array(
        F.when(is_unassigned, "NO_DEPARTMENT"),
        F.when(F.isnull("subscriptions"), "NO_SUBSCRIPTION"),
    )
    return (
        accounts.join(subscription_counts, "user_id", "left")
        .select("user_id", F.explode(F.array_compact(gaps)).alias("gap"), "user_name")
        .join(home_departments, "user_id", "left")
    )


def build_account_roster(
    accounts: DataFrame,
    departments: DataFrame,
    now: datetime,
    search: str = "",
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """List all accounts with role, departments and warnings, paginating those matching ``search``.

    An enabled account needs attention if it has no role, or is a manager without departments.
    """
    primary_first = F.sort_array(
        F.collect_list(F.struct(~F.col("is_primary"), "department_name"))
    )
    names = F.array_join(primary_first["department_name"], ", ").alias(
        "department_names"
    )
    names_by_user = (
        get_department_grants(accounts, departments).groupBy("user_id").agg(names)
    )
    role = F.get("role_names", 0)
    is_unassigned = (role == MANAGER) & F.isnull("department_names")
    is_incomplete = role.isNull() | (role == "") | is_unassigned
    roster = accounts.join(names_by_user, "user_id", "left").select(
        "user_id",
        "user_name",
        role.alias("role_name"),
        F.coalesce("department_names", F.lit("")).alias("department_names"),
        is_disabled(now).alias("disabled"),
        (~is_disabled(now) & is_incomplete).alias("needs_attention"),
        F.contains(F.lower("user_name"), F.lower(F.lit(search))).alias("found"),
    )
    numbered = with_row_number(roster, [F.desc("found"), "user_name", "user_id"])
    position = F.when(F.col("found"), F.col("position"))
    paginated = numbered.withColumns(
        {"position": position, "page": F.ceil(position / page_size)}
    )
    return paginated.drop("found")


def get_roster_page(roster: DataFrame, page: int) -> DataFrame:
    """Return one page of :func:`build_account_roster`, clamping ``page`` to the valid range."""
    last_page = roster.agg(F.max("page")).scalar()
    return roster.filter(F.col("page") == F.least(F.lit(max(page, 1)), last_page))


def summarize_roster(roster: DataFrame) -> DataFrame:
    """Count all accounts, and those that are enabled, disabled or in need of attention."""
    return roster.selectExpr(
        "count(*) AS accounts",
        "count_if(NOT disabled) AS enabled",
        "count_if(disabled) AS disabled",
        "count_if(needs_attention) AS needing_attention",
    )


def migrate_role_members(
    accounts: DataFrame, old_role: str, new_role: str
) -> DataFrame:
    """Replace ``old_role`` with ``new_role`` for its members; ``moved`` marks those new to it."""
    updated_roles = F.transform(
        F.array_compact("role_names"),
        lambda role: F.when(role == old_role, new_role).otherwise(role),
    )
    return accounts.filter(
        null_safe_array_contains("role_names", old_role)
    ).withColumns(
        {
            "moved": ~null_safe_array_contains("role_names", new_role),
            "role_names": F.array_distinct(updated_roles),
        }
    )


def compute_assignment_changes(
    audit_log: DataFrame, accounts: DataFrame, departments: DataFrame
) -> DataFrame:
    """Return the accounts with a department change request, with the latest request applied.

    Unknown codes are dropped and the first remaining one becomes primary. Requesting the same set
    in a different order does not count as a change.
    """
    requests = _filter_events(audit_log, "USER_DEPT_CHANGED").selectExpr(
        "entity_key AS user_id", "audit_id", "detail"
    )
    exploded_codes = latest_per_key(requests, ["user_id"], ["audit_id"]).select(
        "user_id",
        "audit_id",
        F.posexplode_outer(split_codes("detail")).alias("index", "code"),
    )
    valid_code = F.when(F.isnotnull("department_code"), F.struct("index", "code"))
    requested_codes = (
        exploded_codes.join(
            departments, F.col("code") == F.col("department_code"), "left"
        )
        .groupBy("user_id", "audit_id")
        .agg(F.sort_array(F.collect_set(valid_code))["code"].alias("codes"))
    )
    old_set = sorted_distinct_codes("assignments.department_code")
    new_set = sorted_distinct_codes("codes")
    changed = old_set != new_set
    new_assignments = F.transform(
        "codes",
        lambda code, i: F.struct(
            code.alias("department_code"), (i == 0).alias("is_primary")
        ),
    )
    output_cols = {
        "old_codes": F.array_join(old_set, ","),
        "new_codes": F.array_join(new_set, ","),
        "changed": changed,
        "new_primary_code": F.when(changed, F.get("codes", 0)),
        "assignments": F.when(changed, new_assignments).otherwise(F.col("assignments")),
    }
    return (
        accounts.join(requested_codes, "user_id").withColumns(output_cols).drop("codes")
    )


def get_recent_denials(audit_log: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recently logged access-denied events."""
    return get_top_n(
        _filter_events(audit_log, "ACCESS_DENIED"), [F.desc("audit_id")], limit
    ).select("audit_id", "position", "occurred_at", "user_name", "detail", "is_success")
