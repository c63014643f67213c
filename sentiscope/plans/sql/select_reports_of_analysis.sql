SELECT r.analysis_id, r.report_id, r.name, r.kind, r.requested_at
FROM report_requests r JOIN analyses a ON a.analysis_id = r.analysis_id
