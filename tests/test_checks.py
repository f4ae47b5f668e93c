"""Checks, summaries and jobs against their SQL statements or exact bounds."""

from __future__ import annotations

import pytest

from coverwise.plans import agents, insurers
from tests.compare import assert_matches_sql
GATEWAY_NAMES = ["feed_gateway_flatten", "recon_gateway_backfill", "recon_gateway_daily_load",
                 "gateway_latest_declines", "gateway_status_changes"]


@pytest.mark.parametrize("query", [agents.agent_scorecard, insurers.insurer_premium_recon])
def test_scorecards_match_sql(spark, tables, query):
    assert_matches_sql(query(spark, tables), tables, query.__name__)
