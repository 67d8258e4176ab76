-- uses: upload_checks
-- Document text of PDF uploads with pages: page texts joined in page order.
SELECT upload_id, text, substr(text, 1, 3000) AS preview, n_pages, n_text_pages
FROM (
  SELECT p.upload_id, string_agg(coalesce(p.page_text, ''), '' ORDER BY p.page_no) AS text,
         count(*)::INT AS n_pages, count(*) FILTER (WHERE length(p.page_text) > 0)::INT AS n_text_pages
  FROM (SELECT DISTINCT upload_id, page_no, page_text FROM pdf_pages) p
  JOIN upload_checks u ON u.upload_id = p.upload_id AND u.file_type = 'pdf'
  GROUP BY p.upload_id
) AS d
