WITH valid AS (
  SELECT * FROM store_sales
  WHERE family IS NOT NULL AND sales IS NOT NULL AND NOT isnan(sales) AND sales >= 0
    AND (onpromotion IS NULL OR onpromotion >= 0)
), cur AS (
  SELECT store_nbr, family, date, sales, onpromotion, id, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY store_nbr, family, date
                                 ORDER BY ingested_at DESC, id DESC) AS rn
    FROM valid) WHERE rn = 1
), panel AS (
  SELECT family, date, avg(sales) AS sales, avg(onpromotion) AS onpromotion FROM cur GROUP BY family, date
), ranged AS (
  SELECT family, date, sales, onpromotion FROM panel
  WHERE date BETWEEN DATE '2017-01-01' AND DATE '2017-08-15'
), pos AS (
  SELECT date, row_number() OVER (ORDER BY date) AS t FROM (SELECT DISTINCT date FROM ranged)
), codes AS (
  SELECT family, CAST(row_number() OVER (ORDER BY family) - 1 AS INTEGER) AS family_code
  FROM (SELECT DISTINCT family FROM cur)
), rows_ AS (
  SELECT r.family, r.date, r.sales, r.onpromotion, p.t, c.family_code, day(r.date) AS dom,
         CASE WHEN r.date <= DATE '2017-07-01' THEN 'train' ELSE 'valid' END AS split
  FROM ranged r JOIN pos p USING (date) JOIN codes c USING (family)
), fit AS (
  SELECT family,
         regr_sxy(CASE WHEN split = 'train' THEN sales END, t)
           / (regr_sxx(CASE WHEN split = 'train' THEN sales END, t) + 1.0) AS b,
         regr_avgy(CASE WHEN split = 'train' THEN sales END, t) AS my,
         regr_avgx(CASE WHEN split = 'train' THEN sales END, t) AS mx
  FROM rows_ GROUP BY family
), res AS (
  SELECT r.*, (f.my - f.b * f.mx) + f.b * r.t AS ridge_fit,
         r.sales - ((f.my - f.b * f.mx) + f.b * r.t) AS residual
  FROM rows_ r JOIN fit f USING (family)
), tr AS (SELECT * FROM res WHERE split = 'train' AND residual IS NOT NULL AND onpromotion IS NOT NULL),
ranked AS (
  SELECT q.family, q.date, q.split, q.ridge_fit, t.residual,
         row_number() OVER (PARTITION BY q.family, q.date
           ORDER BY (q.onpromotion - t.onpromotion) * (q.onpromotion - t.onpromotion)
                  + (q.family_code - t.family_code) * (q.family_code - t.family_code)
                  + (q.dom - t.dom) * (q.dom - t.dom), t.family, t.date) AS k
  FROM (SELECT * FROM res WHERE onpromotion IS NOT NULL) q CROSS JOIN tr t
), knn AS (
  SELECT family, date, split, ridge_fit, avg(residual) AS knn FROM ranked WHERE k <= 5
  GROUP BY family, date, split, ridge_fit
)
SELECT family, date, split, ridge_fit,
       CASE WHEN ridge_fit + knn < 0 THEN 0.0 ELSE ridge_fit + knn END AS prediction
FROM knn
