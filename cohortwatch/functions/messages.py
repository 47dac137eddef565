"""Human-readable rule code messages for advisers.

Rules return codes, which are cheap to store and aggregate. Pass a custom catalogue to
``describe_codes`` to change the wording or language.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortwatch.functions import gpa
from cohortwatch.functions.risk import CgpaBoundaries
from cohortwatch.functions.text import fixed_point, translate

MESSAGE_CATALOGUE = {
    # Pupil risk factors
    "G2_LOW": "The second-period grade is below the pass mark.",
    "G2_BELOW_TARGET": "The second-period grade passes but misses the target.",
    "G1_LOW": "The first-period grade is below the pass mark.",
    "PAST_FAILURES": "Has failed classes before.",
    "ABSENCE_HIGH": "Was absent more than ten times.",
    "ABSENCE_ELEVATED": "Was absent six to ten times.",
    "STUDY_LOW": "Spends little time studying.",
    "SOCIAL_HIGH": "Goes out often.",
    "HEALTH_LOW": "Reports poor health.",
    "FAMILY_LOW": "Reports strained family relations.",
    "NONE": "The record shows no warning sign.",
    # Pupil strengths
    "G2_STRONG": "The second-period grade meets the target.",
    "G1_STRONG": "The first-period grade meets the target.",
    "ABSENCE_LOW": "Is rarely absent.",
    "STUDY_STEADY": "Studies regularly.",
    "NO_FAILURES": "Has never failed a class.",
    "AIMS_HIGHER": "Wants to go on to higher education.",
    # Pupil interventions
    "ADVISER_REVIEW": "Book a meeting with an adviser or counsellor.",
    "ATTENDANCE": "Keep track of attendance.",
    "STUDY_PLAN": "Agree on a weekly study schedule and a study partner.",
    "REVISION": "Go over the basics from the first period.",
    "TUTORING": "Offer tutoring on the topics that lost marks.",
    "TIME_MANAGEMENT": "Talk about balancing free time and school work.",
    "WELFARE": "Put the pupil in touch with welfare services.",
    "FAMILY_SUPPORT": "Offer mentoring, and involve the family where that helps.",
    # University student interventions
    "IMMEDIATE_REVIEW": "Have an adviser see the student at once.",
    "SUPPORT_PLAN": "Set up a formal support plan.",
    "PRIORITY_CONSULT": "Give the student the next free adviser appointment.",
    "MONITOR_NEXT": "Check again when the next results are in.",
    "SUPPORT_WEAK_COURSES": "Offer help in the weakest courses.",
    "REVIEW_DECLINE": "Ask the student what lies behind the falling GPA.",
    "REVIEW_LOW_GPA": "Find the courses that pull the GPA down, and help there.",
    # Interventions shared by the course and GPA tracks
    "REMEDIAL": "Arrange catch-up classes.",
    "ROUTINE": "No action is needed beyond the usual checks.",
}

_STANDING_PHRASES = {
    "AT_OR_BELOW_Q25": "no higher than the cohort's lower quartile",
    "AT_OR_BELOW_MEDIAN": "no higher than the cohort's median",
    "ABOVE_MEDIAN": "higher than the cohort's median",
}
_TREND_VERBS = {"DECLINING": "fell", "IMPROVING": "rose"}


def describe_codes(
    codes: Column, catalogue: Mapping[str, str] = MESSAGE_CATALOGUE
) -> Column:
    """Map each code in an array to its message, leaving unknown codes unchanged."""
    return F.transform(codes, lambda code: F.coalesce(translate(code, catalogue), code))


def describe_evidence(boundaries: CgpaBoundaries) -> Column:
    """Return standing and trend messages with GPA values, or an empty array if there is no GPA."""
    standing_message = F.format_string(
        "The level %d GPA of %s is %s of %s.",
        gpa.last_level(),
        fixed_point(gpa.last_gpa()),
        translate(gpa.standing(boundaries), _STANDING_PHRASES),
        fixed_point(gpa.standing_boundary(boundaries)),
    )
    verb = translate(gpa.classify_trend(gpa.gpa_change()), _TREND_VERBS)
    change_message = F.format_string(
        "The GPA %s by %s between levels %d and %d.",
        verb,
        fixed_point(F.abs(gpa.gpa_change())),
        gpa.first_level(),
        gpa.last_level(),
    )
    trend_message = F.when(verb.isNotNull(), change_message).otherwise(
        "The GPA has held steady."
    )
    return F.when(
        gpa.last_gpa().isNotNull(), F.array(standing_message, trend_message)
    ).otherwise(F.array())
