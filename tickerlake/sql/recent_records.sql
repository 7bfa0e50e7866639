-- Each user's 6 newest notes and 10 newest tool calls.
SELECT user_id, 'research_notes' AS source, rank, note_id AS record_id, created_at, title AS label FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, note_id) AS INTEGER) AS rank FROM research_notes
) WHERE rank <= 6
UNION ALL
SELECT user_id, 'agent_tool_calls', rank, call_id, created_at, tool_name FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, call_id) AS INTEGER) AS rank FROM agent_tool_calls
) WHERE rank <= 10
