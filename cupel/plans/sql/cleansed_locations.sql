-- The silver locations, each with its corrected country and the bronze row it came from.
SELECT replace(l.cid, '-', '') AS cid,
       coalesce(
           MAP {'U': 'United States', 'G': 'Germany', 'C': 'Canada', 'F': 'France'}
               [upper(l.cntry[1])],
           CASE WHEN length(tidy) > 5 THEN l.cntry END, 'n/a') AS cntry,
       coalesce(MAP {'US': 'United States', 'USA': 'United States', 'DE': 'Germany'}[upper(tidy)],
           nullif(tidy, ''), 'n/a') AS corrected,
       l AS raw
FROM (SELECT *, trim(regexp_replace(cntry, '[\r\n]', '', 'g'), ' ') AS tidy FROM erp_loc_a101) l
