-- Complaint text without tags and symbols, whitespace collapsed.
SELECT case_id,
       trim(regexp_replace(regexp_replace(regexp_replace(coalesce(text, ''), '<[^>]*>', ' ', 'g'),
            '[^A-Za-zÀ-ÖØ-öø-ÿ0-9\s]', ' ', 'g'), '\s+', ' ', 'g'), ' ') AS case_text
FROM cases
