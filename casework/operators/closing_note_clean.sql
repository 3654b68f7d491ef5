-- Closing notes with the fixed literal markup tokens removed, in order.
SELECT case_id, type_id, started_at, closing_note,
       CASE WHEN closing_note = 'NAO INFORMADO' THEN NULL ELSE
       replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(
         closing_note, '<P>', ''), '<BR>', ''), '</P>', ' '), '<P>', ' '), '&GT;', ''), '&NBSP;', ''), '</U>;', ''),
         '</U>', ''), '<U>', ''), '>', ''), '<B', ''), '</B', ''), '<!STARTFRAGMENT', ''), '<!ENDFRAGMENT', '') END AS note_clean
FROM activities
WHERE closing_note IS NOT NULL
