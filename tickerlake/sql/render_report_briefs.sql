-- A Markdown document per analysis report with its file name (UTC day, missing cases as an em dash).
SELECT report_id, 'AI_Report_' || ticker || '.md' AS file_name,
       '# Investment Analysis Report — ' || ticker || chr(10) || '**Recommendation**: ' || recommendation || chr(10) ||
       '**Date**: ' || strftime(timezone('UTC', created_at), '%Y-%m-%d') || chr(10) || chr(10) ||
       '## Executive Summary' || chr(10) || summary || chr(10) || chr(10) ||
       '## Bull Case' || chr(10) || coalesce(bull_case, '—') || chr(10) || chr(10) ||
       '## Bear Case' || chr(10) || coalesce(bear_case, '—') || chr(10) AS markdown
FROM analysis_reports
