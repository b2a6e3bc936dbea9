"""Domain constants and business rule settings for the bonus programme."""

from dataclasses import dataclass
from decimal import Decimal

# Tier labels for trackings. Awards use only TIER1, TIER2 and TIER3.
TIER1, TIER1_EXT, TIER2, TIER3, NO_TIER = TIER_LABELS = (
    "TIER1",
    "TIER1_EXT",
    "TIER2",
    "TIER3",
    "NO_TIER",
)
AWARD_TIERS = (TIER1, TIER2, TIER3)
FIRST, SECOND = HALVES = ("FIRST", "SECOND")
PROMOTER, CUSTOMER = CANDIDATE_TYPES = ("PROMOTER", "CUSTOMER")
REPLACED, INACTIVATED = CHANGE_TYPES = ("REPLACED", "INACTIVATED")

# Number of participants required to complete a tier. The programme is built on pairs, so this is not configurable.
PAIR_SIZE = 2

# The tenant whose users count as members.
TENANT = "main"

# Product names, and the keywords that identify product families.
PRO = "Membership Pro"
ELITE = "Membership Elite"
MEMBERSHIP_FAMILY = "Membership"
APP_FAMILY = "App Subscription"
PRO_PRODUCT_CODE = 20

# Card transaction type names, as full names or substrings.
ENROLLMENT_TYPE = "Enrollment"
ELITE_ENROLLMENT_TYPE = "Enrollment Elite"
ELITE_RENEWAL_TYPE = "Membership™ Elite"
TERMS_TYPE = "Terms Accepted"
APP_FEE_TYPE = "Business Centre Fee"
TURBO_TYPE = "Turbo"


@dataclass(frozen=True)
class BonusRules:
    """Settings for eligibility, tier windows and the renewal window."""

    window_days: int = 7
    promoter_products: tuple[int, ...] = (20, 23, 25, 26, 27, 28)
    customer_products: tuple[int, ...] = (PRO_PRODUCT_CODE,)
    earliest_renewal_day: int = 1
    latest_renewal_day: int = 44

    @property
    def extension_days(self) -> int:
        """Number of days from the cycle start during which a missed first tier can still be earned."""
        return 2 * self.window_days

    @property
    def cycle_days(self) -> int:
        """Number of days from the cycle start during which orders count as candidates."""
        return 3 * self.window_days


@dataclass(frozen=True)
class PayoutRules:
    """Settings for computing second-half payouts from the commission ledger and card charges."""

    standard_window_days: int = 21
    promotional_window_days: int = 7
    enrollment_fee_above: Decimal = Decimal(200)
    renewal_fee_above: Decimal = Decimal(100)
    refund_below: Decimal = Decimal(-100)
    never_fee_types: tuple[str, ...] = (
        "Token Purchase",
        "Travel Credits",
        APP_FEE_TYPE,
    )
    renewal_grace_days: int = 14
    earliest_payout_days: int = 20
    earliest_renewal_days: int = 25
    already_paid_days: tuple[int, int] = (30, 50)
    usual_payment_days: int = 4
    payment_page: str = "/payments/"


@dataclass(frozen=True)
class LegacyRules:
    """Settings for the two legacy rule sets, which rely on the tier windows stored with each sponsor."""

    eligibility: BonusRules = BonusRules()
    extension_days: int = 14
    first_half_types: tuple[int, int, int] = (105, 107, 109)
    elite_rank: int = 3
    payment_delay_days: int = 4
    second_tier_wait_minutes: int = 2
    extension_setback_days: int = 90
    static_excluded_products: tuple[int, ...] = (4, 22)
    static_renewal_days: tuple[int, int] = (30, 44)


@dataclass(frozen=True)
class ForfeitRules:
    """Settings that determine which cancellations forfeit a sponsor's bonus.

    A cancellation more than `within_days` after the member's order is past the renewal period and does
    not forfeit the bonus. The sources have no cancellation date for promoters or for some orders;
    `undated_counts` controls whether those cancellations are treated as early.
    """

    within_days: int = 44
    undated_counts: bool = True


BONUS_RULES = BonusRules()
PAYOUT_RULES = PayoutRules()
LEGACY_RULES = LegacyRules()
FORFEIT_RULES = ForfeitRules()
