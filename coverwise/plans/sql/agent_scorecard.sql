WITH d AS (
  SELECT * REPLACE (lower(trim(agent)) AS agent) FROM (SELECT DISTINCT * FROM contact_records)
  WHERE trim(agent) <> '' AND recorded_at IS NOT NULL AND export IN ('call', 'activity', 'evaluation', 'chat', 'survey')
)
SELECT agent, CAST(date_trunc('month', recorded_at) AS DATE) AS month,
       count(*) FILTER (export = 'call' AND "call".abandoned = 0) AS calls,
       CAST(COALESCE(sum("call".talk_seconds) FILTER (export = 'call' AND "call".abandoned = 0), 0) AS BIGINT) AS talk_seconds,
       CAST(COALESCE(sum(activity.seconds) FILTER (export = 'activity' AND activity.activity IS DISTINCT FROM 'Offline'), 0) AS BIGINT) AS online_seconds,
       count(DISTINCT CAST(recorded_at AS VARCHAR) || '/' || COALESCE('=' || evaluation.evaluator, '')) FILTER (export = 'evaluation') AS evaluations,
       CAST(sum(evaluation.score) FILTER (export = 'evaluation' AND evaluation.max_score IS NOT NULL) AS DOUBLE)
         / nullif(sum(evaluation.max_score) FILTER (export = 'evaluation' AND evaluation.score IS NOT NULL), 0) AS evaluation_score,
       avg(chat.score) FILTER (export = 'chat') AS chat_score,
       100.0::DOUBLE * (count(*) FILTER (export = 'survey' AND survey.recommend_score >= 9) - count(*) FILTER (export = 'survey' AND survey.recommend_score <= 6))
         / nullif(count(survey.recommend_score) FILTER (export = 'survey'), 0) AS promoter_score
FROM d GROUP BY ALL
