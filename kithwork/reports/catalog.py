"""Report definitions: the input fields, transformation and output format of each report.

Each report validates only the fields it needs, so a line skipped by one may count in another.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithwork.files.scratch import materialize
from kithwork.functions.text import concat_fields
from kithwork.operators import (
    engagement,
    followers,
    inactivity,
    pages,
    profiles,
    reciprocity,
    words,
)
from kithwork.reports.running import Report, Run
from kithwork.sources.feeds import ACTIVITY, FOLLOWS, PROFILES
from kithwork.sources.records import (
    SHORT,
    deduplicate_by_key,
    raise_if_malformed,
    parse_usable_records,
)
from kithwork.sources.text import split_key_value


def hobby_frequency(run: Run) -> DataFrame:
    """Count profile lines per hobby. IDs are not parsed, so profiles are not deduplicated."""
    hobbies = parse_usable_records(run.feeds.read("profile_lines"), PROFILES, ["hobby"])
    return profiles.hobby_frequency(hobbies)


def top_pages(run: Run) -> DataFrame:
    """Return the most accessed pages and their owners. Strict mode fails on invalid profile IDs."""
    accesses = parse_usable_records(
        run.feeds.read("activity_lines"), ACTIVITY, ["what_page"]
    )
    count_lines = run.stages.lines(
        "access_counts",
        lambda: pages.page_access_counts(accesses).select(
            concat_fields("\t", "page_id", "n_accesses")
        ),
    )
    counts = split_key_value(count_lines).select(
        F.col("record_key").cast("bigint").alias("page_id"),
        F.col("record_value").cast("bigint").alias("n_accesses"),
    )
    owners = _latest_profiles(run, ["nickname", "job_title"])
    return pages.rank_pages(counts, owners, run.options.top).drop("n_accesses")


def profiles_by_hobby(run: Run) -> DataFrame:
    """Return profiles with the configured hobby. Strict mode fails on missing fields."""
    return profiles.profiles_by_hobby(_read_hobby_profiles(run), run.options.hobby)


def profiles_by_hobby_short(run: Run) -> DataFrame:
    """Return a two-word label for each profile with the configured hobby.

    Strict mode fails on missing fields.
    """
    return profiles.profiles_by_hobby_short(
        _read_hobby_profiles(run), run.options.hobby
    )


def following_counts(run: Run) -> DataFrame:
    """Count outgoing follows per profile. Strict mode fails on invalid IDs or unknown followers."""
    users = _latest_profiles(run, ["nickname"])
    lines = run.feeds.read("follow_lines")
    follows = parse_usable_records(
        lines, FOLLOWS, ["follower_id"], fail_on=run.if_strict("follower_id")
    )
    if run.options.strict:
        unmatched_followers = followers.out_degrees(follows).join(
            users, "page_id", "left_anti"
        )
        raise_if_malformed(unmatched_followers, "follower without a profile")
    return followers.following_counts(follows, users)


def user_activity_summary(run: Run) -> DataFrame:
    """Count actions and distinct pages per user. Strict mode fails on invalid page IDs."""
    actions = parse_usable_records(
        run.feeds.read("activity_lines"),
        ACTIVITY,
        ["by_who", "what_page"],
        min_fields=len(ACTIVITY.columns),
        keep_trailing=True,
        fail_on=run.if_strict("what_page"),
    )
    return engagement.user_activity_summary(actions)


def above_average_owners(run: Run) -> DataFrame:
    """Return pages with more followers than the average followed page.

    Strict mode fails on invalid profile IDs.
    """
    follows = parse_usable_records(
        run.feeds.read("follow_lines"), FOLLOWS, ["followee_id"]
    )
    return followers.above_average_owners(
        follows, _latest_profiles(run, ["nickname", "job_title"])
    )


def inactive_users(run: Run) -> DataFrame:
    """Return users whose last action is at or before the inactivity cutoff.

    Strict mode fails on invalid profile IDs.
    """
    users = _latest_profiles(run, ["nickname"])
    return inactivity.inactive_users(
        _read_timestamped_actions(run), users, run.options.idle_cutoff
    )


def inactive_users_floor(run: Run) -> DataFrame:
    """Like ``inactive_users``, but ignore actions in the first ``idle_days`` days of the epoch."""
    users = _latest_profiles(run, ["nickname"])
    options = run.options
    return inactivity.inactive_users_floor(
        _read_timestamped_actions(run), users, options.idle_cutoff, options.idle_hours
    )


def one_way_followers(run: Run) -> DataFrame:
    """Return users with an unreciprocated follow within their region.

    Strict mode fails on any line with a missing or unparseable required field.
    """
    users, follows = _read_regional_network(run)
    same_region_follows = run.stages.table(
        "same_region_follows", lambda: reciprocity.same_region_edges(follows, users)
    )
    one_way = run.stages.table(
        "one_way_follows", lambda: reciprocity.unreturned(same_region_follows)
    )
    return reciprocity.count_one_way_per_follower(one_way, users).drop("n_one_way")


def one_way_followers_counted(run: Run) -> DataFrame:
    """Like ``one_way_followers``, but infer reciprocity from the record count per user pair.

    Strict mode applies the same checks.
    """
    users, follows = _read_regional_network(run)
    pair_followers = run.stages.table(
        "pair_followers",
        lambda: reciprocity.one_way_followers_by_record_count(follows, users),
    )
    return reciprocity.count_one_way_per_follower(pair_followers, users).drop(
        "n_one_way"
    )


def word_count(run: Run) -> DataFrame:
    """Count the occurrences of each word in the text feed."""
    return words.word_count(run.feeds.read("text_lines"))


def _latest_profiles(
    run: Run, value_columns: list[str], also_fail_on: tuple[str, ...] = ()
) -> DataFrame:
    lines = run.feeds.read_numbered("profile_lines")
    columns = ["page_id", *value_columns]
    strict_checks = run.if_strict("page_id", *also_fail_on)
    records = parse_usable_records(lines, PROFILES, columns, fail_on=strict_checks)
    return deduplicate_by_key(records, "page_id", columns)


def _read_hobby_profiles(run: Run) -> DataFrame:
    lines = run.feeds.read("profile_lines")
    columns = ["nickname", "job_title", "hobby"]
    return parse_usable_records(lines, PROFILES, columns, fail_on=run.if_strict(SHORT))


def _read_timestamped_actions(run: Run) -> DataFrame:
    return parse_usable_records(
        run.feeds.read("activity_lines"), ACTIVITY, ["by_who", "action_time"]
    )


def _read_regional_network(run: Run) -> tuple[DataFrame, DataFrame]:
    users = _latest_profiles(run, ["nickname", "region_code"], (SHORT, "region_code"))
    lines = run.feeds.read("follow_lines")
    edge_columns = ["follower_id", "followee_id"]
    follows = parse_usable_records(
        lines, FOLLOWS, edge_columns, fail_on=run.if_strict(SHORT, *edge_columns)
    )
    users = materialize(users)
    # Without a broadcast join the follows are scanned twice, so materialize to avoid reparsing.
    is_single_scan = reciprocity.can_broadcast_regions(users)
    return users, (
        follows if is_single_scan else materialize(follows.select(edge_columns))
    )


_BY_ID = ("user_id",)
_BY_ID_AS_TEXT = ("string(user_id)",)

_PROFILES = ("profile_lines",)
_WITH_FOLLOWS = (*_PROFILES, "follow_lines")
_WITH_ACTIVITY = (*_PROFILES, "activity_lines")

HOBBY_FREQUENCY = Report(
    hobby_frequency, _PROFILES, "{hobby}\t{n_profiles}", ("hobby",)
)
TOP_PAGES = Report(
    top_pages, _WITH_ACTIVITY, "{page_id},{nickname},{job_title}", ("place",)
)
PROFILES_BY_HOBBY = Report(
    profiles_by_hobby, _PROFILES, "{hobby}\t{nickname} {job_title}"
)
PROFILES_BY_HOBBY_SHORT = Report(
    profiles_by_hobby_short, _PROFILES, "{hobby}\t{short_label}"
)
FOLLOWING_COUNTS = Report(
    following_counts,
    _WITH_FOLLOWS,
    "{nickname}\t{n_following}",
    ("n_following = 0", "string(page_id)"),
)
USER_ACTIVITY_SUMMARY = Report(
    user_activity_summary,
    ("activity_lines",),
    "{user_id}\t{n_actions}, {n_pages}",
    _BY_ID_AS_TEXT,
)
ABOVE_AVERAGE_OWNERS = Report(
    above_average_owners,
    _WITH_FOLLOWS,
    "{page_id},{nickname},{job_title}\t{n_followers}",
)
INACTIVE_USERS = Report(inactive_users, _WITH_ACTIVITY, "{user_id},{nickname}", _BY_ID)
INACTIVE_USERS_FLOOR = Report(
    inactive_users_floor, _WITH_ACTIVITY, "{user_id},{nickname}", _BY_ID
)
ONE_WAY_FOLLOWERS = Report(
    one_way_followers, _WITH_FOLLOWS, "{user_id}\t{nickname}", _BY_ID_AS_TEXT
)
ONE_WAY_FOLLOWERS_COUNTED = Report(
    one_way_followers_counted, _WITH_FOLLOWS, "{user_id}\t{nickname}", _BY_ID_AS_TEXT
)
WORD_COUNT = Report(word_count, ("text_lines",), "{word}\t{n}", ("word",))

REPORTS = {
    report.name: report
    for report in (
        HOBBY_FREQUENCY,
        TOP_PAGES,
        PROFILES_BY_HOBBY,
        PROFILES_BY_HOBBY_SHORT,
        FOLLOWING_COUNTS,
        USER_ACTIVITY_SUMMARY,
        ABOVE_AVERAGE_OWNERS,
        INACTIVE_USERS,
        INACTIVE_USERS_FLOOR,
        ONE_WAY_FOLLOWERS,
        ONE_WAY_FOLLOWERS_COUNTED,
        WORD_COUNT,
    )
}
