"""Test the sponsor tree and linked-login grouping on deep and cyclic graphs that break naive recursion."""

from random import Random

import pytest

from tests.extracts import START, Extract
from tests.support import assert_same_rows, index_by, run_sql
from tierline.analytics.network import MAX_HOLDERS, group_users_by_login
from tierline.queries import network, network_sql


@pytest.fixture(scope="module")
def tangle(tmp_path_factory) -> str:
    """Write an extract with a deep chain, an orphaned chain and varied cycles with long tails, using shuffled IDs."""
    extract, rng = Extract(), Random(4)
    unassigned = [
        extract.promoter(active=rng.choice([1] + [0] * 15)) for _ in range(600)
    ]
    for promoter in unassigned:
        extract.entry(promoter, 10, START, rng.randrange(-5, 20))
    rng.shuffle(unassigned)

    def build_chain(length, parent_id):
        members = [unassigned.pop() for _ in range(length)]
        for member, sponsor in zip(members, [parent_id, *members], strict=False):
            extract[member]["sponsor_id"] = sponsor
        return members

    build_chain(150, None)
    build_chain(5, 404)
    for cycle_length, tail_length in ((1, 3), (2, 0), (4, 70), (16, 2), (67, 20)):
        cycle = build_chain(cycle_length, None)
        extract[cycle[0]]["sponsor_id"] = cycle[-1]
        for _ in range(2):
            build_chain(tail_length, rng.choice(cycle))
    return extract.write(tmp_path_factory.mktemp("tangle"))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(network.sponsor_tree, network_sql.SPONSOR_TREE, id="tree"),
        pytest.param(
            network.downline_totals, network_sql.DOWNLINE_TOTALS, id="downline"
        ),
        pytest.param(
            network.nearest_qualified_upline,
            network_sql.NEAREST_QUALIFIED_UPLINE,
            id="upline",
        ),
    ],
)
def test_pointer_jumping_matches_recursive_sql(spark, tangle, query, statement):
    assert_same_rows(query(spark, tangle).collect(), run_sql(tangle, statement)[1])


def test_logins_link_transitively_but_not_through_placeholders(sources_of):
    # All email addresses and usernames are fictitious.
    extract = Extract()
    chained_users = [extract.user() for _ in range(40)]
    Random(5).shuffle(chained_users)
    for i, user in enumerate(chained_users):
        email = f"box{i // 2}@mail.example"
        extract[user].update(
            email=f" {email.upper()} " if i % 2 else email,
            user_name=f"name{(i + 1) // 2}",
        )
    shared_email_users = [
        extract.user(email="family@mail.example") for _ in range(MAX_HOLDERS)
    ]
    for _ in range(MAX_HOLDERS + 1):
        extract.user(email="none@mail.example", user_name=" ")
    for unlinked_login in (
        {"email": "same"},
        {"user_name": "same"},
        {"user_name": "É"},
        {"user_name": "é"},
    ):
        extract.user(**unlinked_login)

    groups = {
        user: row.group_id
        for user, row in index_by(
            group_users_by_login(sources_of(extract).users), "user_id"
        ).items()
    }
    assert groups == dict.fromkeys(chained_users, min(chained_users)) | dict.fromkeys(
        shared_email_users, min(shared_email_users)
    )
