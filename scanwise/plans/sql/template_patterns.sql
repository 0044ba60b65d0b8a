-- The wasteful habits of each template.
SELECT DISTINCT fingerprint, pattern
FROM (SELECT fingerprint, unnest([
          if(regexp_matches(template, '\bselect (distinct )?(\w+\.)?\*'), 'SELECT_STAR', NULL),
          if(template LIKE '% cross join %', 'CROSS_JOIN', NULL),
          if(template LIKE '% from %' AND template NOT LIKE '% where %', 'NO_FILTER', NULL),
          if(regexp_matches(template, ' order by [^)]*$') AND template NOT LIKE '% limit %',
             'SORT_WITHOUT_LIMIT', NULL)]) AS pattern
      FROM text_templates)
WHERE pattern IS NOT NULL
