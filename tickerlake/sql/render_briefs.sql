-- A Markdown brief per research note with its file name (times in UTC, nulls as an em dash).
SELECT note_id,
       'Research_Brief_' || coalesce(ticker, '—') || '.md' AS file_name,
       '# Research Brief — ' || coalesce(ticker, '—') || chr(10) ||
       '**Title**: ' || coalesce(title, '—') || chr(10) ||
       '**Date**: ' || coalesce(strftime(timezone('UTC', created_at), '%b %d, %H:%M'), '—') || chr(10) || chr(10) ||
       '## Content' || chr(10) || coalesce(content, '—') || chr(10) AS markdown
FROM research_notes
