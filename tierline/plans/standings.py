"""Compute sponsor standings directly from the current sources, without using stored state."""

from functools import cached_property

from pyspark.sql import DataFrame

from tierline.operators.awards import compute_earned_awards
from tierline.operators.bloom import prefilter_if_large
from tierline.operators.campaigns import find_campaign
from tierline.operators.candidates import (
    evaluate_candidates,
    participants,
    get_sponsor_cycles,
)
from tierline.operators.renewals import good_payments
from tierline.operators.tiers import assign_tiers
from tierline.rules import BONUS_RULES, BonusRules
from tierline.sizing import bounded_tasks
from tierline.sources.scratch import materialize
from tierline.sources.tables import Sources


class Standings:
    """Pipeline stages from cycles to awards, using one campaign's product settings. Defaults to all cycles."""

    def __init__(
        self,
        sources: Sources,
        campaign: int | str,
        rules: BonusRules = BONUS_RULES,
        cycles: DataFrame | None = None,
    ):
        self.sources, self.rules = sources, rules
        self.campaign = find_campaign(sources.promotions, campaign)
        self.cycles = (
            get_sponsor_cycles(sources.promoters) if cycles is None else cycles
        )

    @cached_property
    def candidates(self) -> DataFrame:
        """All orders placed within a cycle, with an eligibility flag."""
        return evaluate_candidates(
            self.sources, self.cycles, self.campaign.excluded_products, self.rules
        )

    @cached_property
    def participants(self) -> DataFrame:
        """Each participant's first qualifying order."""
        return materialize(participants(self.candidates))

    @cached_property
    def tiers(self) -> DataFrame:
        """Participants with their assigned tiers."""
        return assign_tiers(self.participants, self.rules.window_days)

    @cached_property
    def awards(self) -> DataFrame:
        """The awards each sponsor has earned, by tier and half."""
        with bounded_tasks(self.sources.orders):
            payments = prefilter_if_large(
                self.sources.payments, self.participants, "order_id"
            )
        return compute_earned_awards(self.tiers, good_payments(payments), self.rules)
