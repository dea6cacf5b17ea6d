"""One page for each site that is read by rules; all pages are made up for the tests."""

import datetime as dt

import pytest

from jobfeed.operators.sites import SITES, site_offers
from jobfeed.schema import CRAWL_PAGES

FETCHED = dt.datetime(2026, 3, 4, 5, 6, 7)
B = "page__content__main__desc"

# Provider: end of the page's address, page, and title, date, location, company, contract, sector, pay, reference, job
# kind and description of the offer.
PAGES = {
    "adsearch": ("/job/1", f"""<header class="{B}__header"><h1 class="{B}__header__title">Chef</h1>
        <div class="{B}__header__date"><span>o</span> Publié le 7 juillet 2026</div>
        <p><span>Type de contrat</span><span>CDD</span></p><p><span>Lieu de travail</span><span>Lyon (69)</span></p>
        <p><span>Référence de l'offre</span><span>Ref feR12</span></p><p><span>Salaire</span><span>30 k</span></p></header>
        <div class="{B}__inner">Un poste</div>""",
        ("Chef", dt.datetime(2026, 7, 7), "Lyon", "", "CDD", "", "30 k", "feR12", "Temps plein", "Un poste")),
    "carrefour": ("/offre/77-boucher", """<h1 class="job-offer-intro-title">Boucher</h1>
        <div>Publiée le <span class="label-desc-txt">5/2/26</span></div>
        <div class="contrat-type"><span class="type-txt">CDI - Temps partiel</span></div>
        <div class="contrat-place"><span class="type-txt-place">Caen</span></div>
        <section id="job-place"><h1 class="article-title">Market Caen</h1></section><div class="desc-content">Viande</div>""",
        ("Boucher", dt.datetime(2026, 2, 5), "Caen", "Market Caen", "CDI", "", "", "77", "Temps partiel", "Viande")),
    "emplois": ("/v/1", """<section class="apply-online-box"><div class="inner"><h1>Caissier
          H/F</h1><ul><li> </li><li>Vente</li><li>05.02.2026</li></ul><table><tr><td>Type de contrat:</td><td>CDD</td></tr>
        <tr><td>Lieu:</td><td>Metz</td></tr><tr><td>Référence de l'offre:</td><td>L-9</td></tr></table></div></section>
        <section class="vacancy-page"><div class="vacancy-features"><ul><li>Un</li></ul></div>
        <div class="inner"><p>Deux<!-- note --></p></div></section>""",
        ("Caissier H/F", dt.datetime(2026, 2, 5), "Metz", "emplois.lidl.fr", "CDD", "Vente", "", "L-9", "Temps plein",
         "Un\n\nDeux")),
    "expectra": ("/offre/E5/chef", """<div class="offer-title"><h1>Juriste</h1></div><p>Offre publiée le 1 mars 2026</p>
        <div class="offer-resume"><b>Type du contrat</b> CDI<br><b>Lieu de travail</b> Nice (06)<br>
        <b>Secteur </b> Droit<br><b>Salaire</b> 40 k</div><div class="widget-offer-agency"><h2>Agence Nice</h2></div>
        <div class="offer-rte">Lois</div>""",
        ("Juriste", dt.datetime(2026, 3, 1), "Nice", "Agence Nice", "CDI", "Droit", "40 k", "E5", "Temps plein", "Lois")),
    "geny-interim": ("/offres/g-8//", """<div class="two-thirds"><div><div><div><h1>Grutier</h1><strong><p>Haut</p></strong>
        </div></div></div></div><div class="shortcode-unorderedlist"><dl><dt>Date de début</dt><dd>03.02.2026</dd>
        <dt>Contrat </dt><dd>Mission</dd><dt>Lieu</dt><dd>Brest</dd><dt>Secteur d'activité</dt><dd>BTP</dd>
        <dt>a</dt><dd>b</dd><dt>c</dt><dd>d</dd><dt>Taux</dt><dd>13 €</dd></dl></div>""",
        ("Grutier", dt.datetime(2026, 2, 3), "Brest", "", "Mission", "BTP", "13 €", "g-8", "Temps plein", "Haut")),
    "gezim-fr": ("/o/1", """<h1>Aide  soignant</h1><p class="soustitre">Publié hier</p>
        <div class="info"><ul><li>Vacation</li><li>x</li><li>Clinique</li></ul></div>
        <div class="col-md-8"><ul><li>y</li><li>Pau</li><li>Z3</li></ul></div><div class="entry-content">Soins</div>""",
        ("Aide soignant", FETCHED, "Pau", "Clinique", "Vacation", "", "", "Z3", "Temps plein", "Soins")),
    "groupe_adeva": ("/o/1", """<div id="emploi-header"><h1>Plombier</h1><span class="icon-wrap"><span>Bâtiment</span></span>
        <p><span>Date de parution :</span> 9 août 2026</p><p><span>Référence :</span> A4</p>
        <p><strong>Type de contrat :</strong> CDD</p><p><strong>Lieu :</strong> Albi</p><p><strong>Salaire :</strong> 12 €</p>
        </div><div id="emploi-content">Tuyaux</div>""",
        ("Plombier", dt.datetime(2026, 8, 9), "Albi", "groupe-adeva.fr", "CDD", "Bâtiment", "12 €", "A4", "Temps plein",
         "Tuyaux")),
    "groupeactual": ("/o/1", """<head><meta property="og:url" content="https://x.example/o-b-55"></head>
        <h2 class="annonce-titre">Cariste</h2><p>Publié le 2/3/2026</p><p class="my-hero-details">
        <span><i class="fas fa-suitcase"></i> CDI</span><span><i class="fa-map-marker-alt"></i> Laval</span>
        <span><i class="fa-euro-sign"></i> 11 €</span><span><i class="fa-clock"></i> Temps partiel</span></p>
        <span class="agency-name">Actual Laval</span><article class="wrap">Palettes</article>""",
        ("Cariste", dt.datetime(2026, 3, 2), "Laval", "Actual Laval", "CDI", "", "11 €", "55", "Temps partiel", "Palettes")),
    "kpmgfr": ("/jobs/audit-h-f-812", """<head><meta property="og:site_name" content="Cabinet"></head>
        <div class="content_header"><h1 class="title">Audit</h1></div><h4 class="primary_location"><a><span>i</span> Paris</a></h4>
        <dl class="field_category"><dd><span>Conseil</span></dd></dl><div class="job_description">Comptes</div>""",
        ("Audit", FETCHED, "Paris", "Cabinet", "CDI", "Conseil", "", "812", "Temps plein", "Comptes")),
    "lejobadequat": ("/o/1", """<div class="pageHeader_agenceNavWrapper"><div class="agenceLink_title">Agence Dax</div></div>
        <div><div class="pageHeader_secteur"><div class="job_secteur_infos"><div class="job_secteur_title">Bois</div>
        <div class="job_secteur_ref"><b>Réf</b> : Q7</div></div></div><h1>Menuisier</h1><div class="the_job_meta">
        <p><i class="icon-shaking-hands"></i> CDD</p><p><i class="icon-marker"></i> Dax (40)</p></div></div>
        <div class="section job_content">Portes</div>""",
        ("Menuisier", FETCHED, "Dax", "Agence Dax", "CDD", "Bois", "", "Q7", "Temps plein", "Portes")),
    "manpower": ("/emploi/metal-12.html", """<head><meta name="author" content=".Manpower."></head>
        <div class="infos-lieu"><h1>Soudeur</h1></div><div class="info-agency"><b>Agence</b> 1<br><b>Date de l'annonce</b> :
        4/2/2026</div><ul><li><b>Contrat :</b> CDD </li><li><b>Lieu de travail :</b> Le
        Mans</li><li><b>Secteur d'activité :</b> Métal</li><li><b>Salaire :</b> 14 €</li></ul>
        <article id="post-description"><div>Souder</div></article>""",
        ("Soudeur", dt.datetime(2026, 2, 4), "Le Mans", "Manpower", "CDD", "Métal", "14 €", "metal-12", "Temps plein",
         "Souder")),
    "mbda-system": ("/o/1", """<h2 class="job-title">Ingénieur </h2><h3 class="job-title"> radar
        H/F</h3><p class="date">2026-02-11 10:00</p>
        <div class="col-md-8"><ul><li>Permanent</li><li>Bourges</li><li>M6</li></ul></div>
        <div class="col-lg-10"><p>Radar</p><p>Essais</p></div>""",
        ("Ingénieur radar H/F", dt.datetime(2026, 2, 11), "Bourges", "", "Permanent", "", "", "M6", "Temps plein", "Radar\n\nEssais")),
    "serva": ("/o/1", """<h1>Tourneur</h1><p>Statut : <span>Pourvue</span></p><p class="soustitre">Réf.S22 - publiée le 6 juillet 2026</p>
        <ul class="infoTechnique"><li><span>Usinage</span></li></ul><div class="fonction_contact"><p>Dole</p></div>
        <div class="infoContact"><h3>Contact<br>Serva Dole<br> </h3></div><div class="offre"><p>Tours</p></div>""",
        ("Tourneur", dt.datetime(2026, 7, 6), "Dole", "Serva Dole", "", "Usinage", "", "S22", "Temps plein", "Tours")),
    "sos_interim": ("/job/macon-3/", """<h1>Maçon</h1><table class="wpjb-info"><tr><td>Date de publication</td><td></td></tr>
        <tr><td>Type de contrat</td><td><a>Intérim</a></td></tr><tr><td>Lieu</td><td><span>Sète</span></td></tr>
        <tr><td>Secteur d'activite</td><td><a>BTP</a></td></tr><tr><td>Nom de l'agence</td><td> ( SOS Sète ( </td></tr>
        </table><div class="wpjb-job-content"><p>Murs</p></div>""",
        ("Maçon", FETCHED, "Sète", "SOS Sète", "Intérim", "BTP", "", "macon-3", "Temps plein", "Murs")),
    "walterspeople": ("/o/1", """<div class="job-advert-title"><h2>Comptable</h2></div>
        <p class="job-advert-attribute-date-posted"><span class="job-advert-attribute-value">8 mai 2026</span></p>
        <p class="job-advert-attribute-location"><span class="job-advert-attribute-value">Lille</span></p>
        <p class="job-advert-attribute-jobref"><span class="job-advert-attribute-value">Réf : W1</span></p>
        <p><span>Salaire</span><span>35 k</span></p><div itemprop="description">Bilans</div>""",
        ("Comptable", dt.datetime(2026, 5, 8), "Lille", "Walters People", "CDI", "", "35 k", "W1", "Temps plein", "Bilans")),
}
FIELDS = ["title", "date", "location", "company", "contractKind", "sector", "remuneration", "reference", "jobKind",
          "description"]


@pytest.fixture(scope="module")
def offers(spark):
    base = {"request_key": "k", "seed_id": 1, "role": "detail", "status": 200, "cursor": 1, "fetched_at": FETCHED}
    pages = [{**base, "page_id": i, "provider": name, "url": f"https://{SITES[name].host}{end}", "html": html}
             for i, (name, (end, html, _)) in enumerate(PAGES.items())]
    pages += [{**base, "page_id": 100 + i, "provider": name, "url": "https://x.example/", "html": "<p>"}
              for i, name in enumerate(SITES)]
    rows = [tuple(p[f.name] for f in CRAWL_PAGES.fields) for p in pages]
    return site_offers(spark.createDataFrame(rows, CRAWL_PAGES)).collect()


@pytest.mark.parametrize("name", SITES)
def test_every_field_of_a_page(offers, name):
    [offer] = [o for o in offers if o.provider == name and o.page_id < 100]
    assert dict(zip(FIELDS, PAGES[name][2])) == {f: offer[f] for f in FIELDS}


def test_status_is_read_where_the_site_shows_one(offers):
    assert {o.provider for o in offers if o.status != "new"} == {"serva"}
    assert {o.status for o in offers if o.provider == "serva"} == {"Pourvue", "new"}


def test_pages_without_any_field_still_give_a_row(offers):
    bare = [o for o in offers if o.page_id >= 100]
    assert len(bare) == len(SITES) and {o.title for o in bare} == {""}
